"""Alike photos against a comparison of all pairs."""

from __future__ import annotations

import random

from chanlake.operators.image_hashes import alike_pairs


def signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def test_no_alike_pair_is_missed(spark):
    rng = random.Random(8)
    hashes = [rng.getrandbits(64) for _ in range(40)]
    for h in list(hashes):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                h ^= 1 << bit
            hashes.append(h)
    hashes = sorted({signed(h) for h in hashes})
    expected = {(a, b) for a in hashes for b in hashes if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    found = alike_pairs(spark.createDataFrame([(h,) for h in hashes + hashes[:9]], "phash bigint"), 4)
    assert {tuple(r) for r in found.collect()} == expected
