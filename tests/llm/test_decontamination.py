"""Benchmark overlaps on planted passages, and a brute-force alignment."""

from __future__ import annotations

import random

from chanlake.llm.decontamination import find_overlaps, without_benchmark

rng = random.Random(2)
WORDS = [f"w{i}" for i in range(3000)]
ITEMS = [(i, " ".join(rng.choices(WORDS, k=n))) for i, n in enumerate([40, 25, 14, 13, 12, 60])] + [(6, None), (7, "")]


def within(text: str, lead: int) -> str:
    return " ".join(rng.choices(WORDS, k=lead) + text.split() + rng.choices(WORDS, k=30))


def edited(text: str, every: int) -> str:
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split()))


DOCS = [
    (0, within(ITEMS[0][1], 10)), (1, within(ITEMS[1][1].upper().replace(" ", ",\n  "), 0)), (2, within(edited(ITEMS[0][1], 7), 4)),
    (3, within(ITEMS[3][1], 5)), (4, within(ITEMS[4][1], 5)), (5, within("", 200)), (6, None), (7, ""), (8, "w1"),
    (9, within(" ".join(ITEMS[5][1].split()[20:40]), 3)), (10, within(edited(ITEMS[5][1], 2), 3)),
    (11, within(" ".join(ITEMS[5][1].split()[:9]), 3)),
]


def test_planted_passages_are_found_and_nothing_else(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_overlaps(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 0), (3, 3), (9, 5)}
    assert (found[0, 0]["first_word"], found[0, 0]["n_words"], found[0, 0]["n_matched"]) == (10, 40, 40)
    assert (found[2, 0]["n_words"], found[2, 0]["n_matched"]) == (40, 35)
    assert found[9, 5]["n_words"] == 20


def test_filter_keeps_clean_rows_with_their_columns(spark):
    docs = spark.createDataFrame([(*d, "s", d[0]) for d in DOCS], "doc_id long, text string, source string, item_id long")
    kept = without_benchmark(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 6, 7, 8, 10, 11]


def test_two_replaced_words_in_any_window_place_are_tolerated(spark):
    item = [f"q{i}" for i in range(13)]
    rows = []
    for a in range(13):
        for b in range(a + 1, 13):
            rows.append((len(rows), " ".join("x" if i in (a, b) else w for i, w in enumerate(item))))
    found = find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                          spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert found.select("doc_id").distinct().count() == len(rows)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_overlaps(docs, items).count() == 0 and without_benchmark(docs, items).count() == len(DOCS)
    assert find_overlaps(docs.limit(0), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0


def plain_overlaps(doc: list[str], item: list[str]) -> set[tuple[int, int, int]]:
    """Every overlap of two word lists, by trying each alignment and each window on it from left to right."""
    found = set()
    for shift in range(-len(item), len(doc)):
        same = {w: doc[w] == item[w - shift] for w in range(max(shift, 0), min(len(doc), len(item) + shift))}
        end = min(same, default=0)
        for w in sorted(same):
            if w < end or w + 12 not in same or sum(same[i] for i in range(w, w + 13)) < 11:
                continue
            a, b = w, w + 13
            wider = [e for e in range(b + 1, max(same) + 2) if same[e - 1] and 5 * sum(same[i] for i in range(a, e)) >= 4 * (e - a)]
            b = max(wider, default=b)
            wider = [s for s in range(end, a) if same[s] and 5 * sum(same[i] for i in range(s, b)) >= 4 * (b - s)]
            a = min(wider, default=a)
            agree = [i for i in range(a, b) if same[i]]
            end = agree[-1] + 1
            found.add((agree[0], end - agree[0], len(agree)))
    return found


def test_overlaps_equal_a_plain_alignment(spark):
    few = [f"v{i}" for i in range(40)]
    items = [(i, rng.choices(WORDS if i % 2 else few, k=rng.randrange(10, 120))) for i in range(8)]
    docs = []
    for i in range(60):
        words = items[i % 8][1]
        changed = [w if rng.random() > (i % 5) / 12 else "other" for w in words]
        middle = len(words) // 3
        changed[middle: 2 * middle] = rng.choices(WORDS, k=middle) if i % 3 == 0 else changed[middle: 2 * middle]
        docs.append((i, rng.choices(few, k=rng.randrange(20)) + changed + rng.choices(few, k=10) + (words[:20] if i % 7 == 0 else [])))
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    found = sorted(map(tuple, find_overlaps(*frames).collect()))
    assert found == sorted((d, i, *o) for d, doc in docs for i, item in items for o in plain_overlaps(doc, item)) and len(found) > 60


def test_both_ends_of_an_item_are_reported(spark):
    item = [f"q{i}" for i in range(80)]
    copied = item[:20] + ["new"] * 40 + item[60:]
    found = find_overlaps(spark.createDataFrame([(1, " ".join(copied))], "doc_id long, text string"),
                          spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted((r["first_word"], r["n_words"]) for r in found.collect()) == [(0, 20), (60, 20)]
