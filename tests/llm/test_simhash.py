"""Fingerprints against a plain count of bits, and links against all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from chanlake.llm import simhash

rng = random.Random(4)
TEXTS = [None, "", " \n", "One", "one two", "ONE\ttwo three", "a b a b a b a b", "é É ß x", " ".join(rng.choices("abcdefgh", k=5000))]


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits: dict[int, int], radius: int) -> dict[int, int]:
    """Per id the smallest id it reaches, comparing every pair."""
    label = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            low = min(label[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= radius)
            changed |= low < label[i]
            label[i] = low
    return label


def test_fingerprints_and_groups_of_odd_texts(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(i + 100, t, 0) for i, t in enumerate(TEXTS)]
    out = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, bits int").repartition(3)).collect()
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    label = components(bits, 2)
    assert sorted(map(tuple, out)) == [(i, f"{bits[i]:016x}", label[i]) for i in sorted(bits)]
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("parts, tile_rows", [(1, 2048), (4, 3), (8, 2048)])
def test_links_connect_what_all_pairs_connect(spark, parts, tile_rows):
    bits = [0, (1 << 64) - 1, 1 << 63]
    while len(bits) < 400:  # chains of values that differ in up to three bits
        bits.append(rng.choice(bits[-20:]) ^ sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 3, 3, 30]))}))
    bits = sorted(set(bits))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), parts=parts, tile_rows=tile_rows).collect()
    number = {b: i for i, b in enumerate(signed)}
    a, b = ([number[r[c]] for r in found] for c in ("a", "b"))
    assert all((bits[i]) != bits[j] for i, j in zip(a, b))
    expected = components(dict(enumerate(bits)), 2)
    assert simhash.stars(len(bits), a, b).tolist() == [expected[i] for i in range(len(bits))]
    assert 20 < len(set(expected.values())) < 380
