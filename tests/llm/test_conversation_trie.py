"""The trie against a dictionary of all openings."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from chanlake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                     sum(len(p) == len(path) + 1 for p in under), sum(p not in parents for p in under),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(df) -> list[tuple]:
    assert df.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted([tuple(r) for r in df.collect()], key=str)


def made_up(n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats: few distinct turns, so that many openings agree, and one chat that many repeat."""
    rng = random.Random(3)
    chats = {i: [(("user", "bot")[d % 2], rng.choice(["a", "bé", "c" * 5])) for d in range(rng.randrange(1, 7))] for i in range(n)}
    return chats | {i: [("user", "hi"), ("bot", "hello")] for i in range(n, n + n // 3)}


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 1 << 18])
def test_equals_a_dictionary_of_openings(spark, shard_turns):
    chats = made_up(120)
    rows = [(i, d, *turn) for i, turns in chats.items() for d, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("depth", F.lit("x")).withColumn("key", F.lit(1))
    assert found(trie.prefix_nodes(trie.turn_paths(df), shard_turns)) == expected(chats)


def test_openings_come_from_another_conversation(spark):
    chats = made_up(60)
    del chats[10]
    df = spark.createDataFrame([(i, d, *turn) for i, turns in chats.items() for d, turn in enumerate(turns)], SCHEMA)
    turns = {i: zlib.crc32(str(i).encode()) % 9 for i in chats}
    rebuilt = {i: chats.get(i - i % 5, [])[: turns[i]] + own[turns[i]:] for i, own in chats.items()}
    assert [] in rebuilt.values()
    paths = trie.turn_paths(df)
    out = trie.with_openings(paths, F.col("conv_id") - F.col("conv_id") % 5, (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int"))
    assert found(trie.prefix_nodes(out)) == expected(rebuilt)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (None, 1, "user", "of no conversation"), (2, 5, "user", "first")]
    assert found(trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected(
        {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")]})
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation(spark):
    rows = spark.range(20_000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("x").alias("text"))
    out = trie.conversation_trie(rows)
    assert out.count() == 20_001 and out.agg(F.max("depth"), F.max("n_leaves"), F.max("saved_tokens")).first()[:] == (20_000, 1, 0)
