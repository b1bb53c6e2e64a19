"""Shards fit their limit, and only buckets over the limit are split."""

from __future__ import annotations

from collections import defaultdict

from chanlake.llm.sharding import assign_shards


def sizes(df) -> dict[str, list[int]]:
    out = defaultdict(list)
    for r in df.collect():
        out[r["shard"]].append(len((r["text"] or "").encode()))
    return out


def test_shards_fit_and_parents_do_not(spark):
    rows = [(i, "é" * (i * 37 % 400)) for i in range(900)] + [(900, "x" * 50_000), (901, None), (902, "")]
    shards = sizes(assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 6000))
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(s) <= 6000 or len(s) == 1 for s in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a in names for b in names if a != b)
    for name in names:
        family = [n for s, v in shards.items() if s.startswith(name[:-1]) for n in v]
        assert sum(family) > 6000


def test_one_shard_empty_table_and_clashing_columns(spark):
    rows = [(1, "a", "old", 5), (2, None, None, 6)]
    df = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string, bits int"))
    assert sorted((r["doc_id"], r["shard"], r["bits"]) for r in df.collect()) == [(1, "all", 5), (2, "all", 6)]
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_over_the_limit_are_split(spark):
    df = spark.createDataFrame([(1, "x" * 100)] * 64 + [(2, "y")], "doc_id long, text string")
    shards = sizes(assign_shards(df, 1000))
    assert sum(map(len, shards.values())) == 65 and all(sum(s) <= 1000 for s in shards.values())
