"""Near-duplicate groups against exact Jaccard similarity computed by brute force."""

from __future__ import annotations

import itertools
import random

import regex
from pyspark.sql import functions as F

from chanlake.operators import near_duplicates
from chanlake.operators.components import connected_components
from chanlake.operators.near_duplicates import bucket_links, near_duplicate_groups

SCHEMA = "channel_name string, message_id bigint, message_date timestamp_ntz, message_text string"


def _shingles(text: str) -> set[str]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", " ".join(text.lower().split()))
    if len(words) < 3:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _jaccard(a: str, b: str) -> float:
    x, y = _shingles(a), _shingles(b)
    return len(x & y) / len(x | y)


def _frame(spark, texts):
    rows = [(f"ch{i % 3}", i, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("message_date", F.current_timestamp().cast("timestamp_ntz"))


# Made-up advertisement texts for the test.
BASE = "Paracetamol 500mg tablets in stock now price 120 birr call 0911 visit our shop near the main square today"
TEXTS = [
    BASE,
    BASE.upper(),                                   # same text up to case
    "  " + BASE.replace(" ", "   ") + "\n",         # same text up to spacing
    BASE.replace("today", "tomorrow"),              # one word changed at the end
    BASE.replace("120", "125"),                     # price changed in the middle
    "Amoxicillin 250mg capsules out of stock we will tell you when they arrive again",
    "Amoxicillin 250mg capsules out of stock we will tell you when they arrive again soon",
    "Vitazuna in stock 534 birr visit our shop near the main square",
    "Glykora in stock 322 birr visit our shop near the main square",   # same template, other offer
    "Wash your hands often",
    "wash  your hands OFTEN",
    "ጤና ይስጥልን",
    "",
    "   ",
    None,
    "🌿🌿",
]


def test_groups_follow_exact_similarity(spark):
    out = near_duplicate_groups(_frame(spark, TEXTS)).collect()
    group = {r.message_id: r.group_id for r in out}
    words = [i for i, t in enumerate(TEXTS) if t and _shingles(t) - {""}]
    for i, j in itertools.combinations(words, 2):
        s = _jaccard(TEXTS[i], TEXTS[j])
        if s >= 0.85:
            assert group.get(i) is not None and group.get(i) == group.get(j), (i, j, s)
        elif s <= 0.45:
            assert group.get(i) is None or group.get(i) != group.get(j), (i, j, s)
    # Texts without a word never enter a group; a single text is no group.
    assert not {12, 13, 14, 15, 11} & set(group)


def test_group_columns_count_messages_and_channels(spark):
    out = near_duplicate_groups(_frame(spark, TEXTS)).collect()
    by_group: dict[str, list] = {}
    for r in out:
        by_group.setdefault(r.group_id, []).append(r)
    for rows in by_group.values():
        assert {r.n_messages for r in rows} == {len(rows)}
        assert {r.n_channels for r in rows} == {len({r.channel_name for r in rows})}
        assert len({r.group_text for r in rows}) == 1
    hands = [rows for rows in by_group.values() if {9, 10} <= {r.message_id for r in rows}]
    assert len(hands) == 1 and hands[0][0].group_text == "wash your hands often"


def test_one_large_bucket_becomes_one_group(spark):
    # Many reposts of one made-up offer, each with its own trailing reference number.
    texts = [f"{BASE} ref {n}" for n in range(400)] + ["Completely different notice about opening hours on holidays"]
    out = near_duplicate_groups(_frame(spark, texts)).collect()
    groups = {r.group_id for r in out}
    assert len(groups) == 1
    assert len(out) == 400 and {r.n_messages for r in out} == {400} and {r.n_channels for r in out} == {3}


def test_two_families_in_one_bucket_are_both_found(spark):
    # made-up signatures: every text shares the first band, and agrees with its own family only
    rows = [(0, 1, f"f{i % 9}-{i:03d}".encode(), [1] * 4 + [i % 9 + 10] * 55 + [i]) for i in range(180)]
    links = bucket_links(spark.createDataFrame(rows, "band int, bucket bigint, text_key binary, sig array<bigint>"), 0.7).collect()
    groups = {}
    for a, b in links:
        assert bytes(a)[:2] == bytes(b)[:2]
        groups.setdefault(bytes(a)[:2], set()).update((bytes(a), bytes(b)))
    assert len(groups) == 9 and all(len(g) == 20 for g in groups.values()) and len(links) < 180 * 9


def test_a_text_like_a_member_but_no_representative_joins_its_group(spark, monkeypatch):
    # made-up signatures: in each bucket, neighbours of a chain agree in 48 of 60 places, other texts in fewer than 42
    chain = [[1] * 4 + [0] * 56]
    for step in range(1, 5):
        chain.append([step if (i - 4) // 12 == step - 1 else v for i, v in enumerate(chain[-1])])
    rows = [(0, c, f"{c:02d}-{i}".encode(), [v + 10 * c if k >= 4 else v for k, v in enumerate(sig)])
            for c in range(30) for i, sig in enumerate(chain)]
    buckets = spark.createDataFrame(rows, "band int, bucket bigint, text_key binary, sig array<bigint>")
    for block, frame in ((2048, buckets), (7, buckets.withColumn("bucket", F.lit(0).cast("bigint")))):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
        labels = {bytes(r.node): bytes(r.label) for r in connected_components(bucket_links(frame, 0.7)).collect()}
        assert labels == {key: key[:3] + b"0" for _, _, key, _ in rows}


def test_a_bucket_of_unlike_texts_takes_few_rounds(spark):
    # Made-up signatures of one bucket: 1,500 unlike texts, some of which have one close relative.
    rng = random.Random(8)
    sigs = [[rng.randrange(1 << 40) for _ in range(64)] for _ in range(1500)]
    sigs += [[v if i < 60 else 0 for i, v in enumerate(s)] for s in sigs[:40]]
    rows = [(0, 1, i.to_bytes(4, "big"), s) for i, s in enumerate(sigs)]
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    links = bucket_links(spark.createDataFrame(rows, "band int, bucket long, text_key binary, sig array<bigint>"), 0.8).collect()
    assert {frozenset(int.from_bytes(bytes(k), "big") for k in (r["a"], r["b"])) for r in links} == {frozenset((i, 1500 + i)) for i in range(40)}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - len(before) < 100
