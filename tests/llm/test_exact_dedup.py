"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from chanlake.llm import bloom
from chanlake.llm.exact_dedup import group_equal_texts

ROWS = [(5, "a b"), (3, "a \t\n b"), (9, "a b "), (4, None), (1, ""), (7, " "), (8, " "), (2, "A b"), (6, "a\x0bb"),
        (10, "é x"), (11, "é  x")] + [(i, f"text {i % 300}") for i in range(100, 1000)]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_groups_equal_a_dictionary_of_texts(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    assert {tuple(r) for r in group_equal_texts(df).collect()} == expected(ROWS)


def test_slices_of_the_hash_space_give_the_same_groups(spark):
    rows = ROWS + [(i, f"more {i % 7000}") for i in range(1000, 10_000)]
    df = spark.createDataFrame([(*r, 1, b"z") for r in rows], "doc_id long, text string, keep_id long, digest binary")
    assert {tuple(r) for r in group_equal_texts(df, most_filter_bits=1 << 16).collect()} == expected(rows)


def test_empty_table(spark):
    assert group_equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_finds_every_repeated_hash_and_few_others(spark):
    once = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 4000)
    rows = [(int(h),) for h in [*once, *once[:500]]]
    _, twice = bloom.build(spark.createDataFrame(rows, "h long").repartition(6), 1 << 16)
    found = bloom.contains(twice, once.view(np.uint64))
    assert found[:500].all() and found[500:].mean() < 0.02
