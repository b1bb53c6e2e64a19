"""Prefix trie of conversations, to see how many tokens training can share.

Conversations that open with the same turns share those turns' computation.
Each conversation becomes a path of 16-byte turn digests.  The paths are sorted
over the cluster and cut into shards of bounded size.  A shard numbers its
digests in a dictionary and grows a ternary search tree over those numbers; the
paths go in middle first, which keeps the tree balanced.  One pass over the
nodes, newest first, then sums members, leaves and savings.

Only the nodes on the first and last path of a shard can occur in another one.
Their sums are added up by a hash of the path, less what two neighbouring shards
both counted for the opening that they share.

A conversation is held as one row of some 20 bytes per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.operators.joins import small_side
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

SHARD_TURNS = 1 << 18
DIGEST_BYTES = 16
NO_ENDS = hashlib.sha256().hexdigest()
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *_SUMS)],
                   ("ends", pa.string()), ("ends_from", pa.int64()),
                   ("opens", pa.binary()), ("closes", pa.binary()), ("sizes", pa.list_(pa.int32()))])
_NODE_SQL = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends string, ends_from long, opens binary, closes binary, sizes array<int>")


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row (conv_id, path, sizes) per conversation: the digests of its turns end to end, and their text sizes in bytes.

    Turns are ordered by ``turn``, NULL first; rows that repeat a turn number
    are ordered by their digest.  NULL roles and texts count as empty, rows
    without a conv_id belong to no conversation, other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256), 1, 2 * DIGEST_BYTES)
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                            F.octet_length(text).alias("size")).alias("turn"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join(F.col("turns.digest"), "")).alias("path"), F.col("turns.size").alias("sizes"))


def with_openings(paths: DataFrame, source: Column, turns: Column) -> DataFrame:
    """``paths`` whose first ``turns`` turns are replaced by those of the conversation ``source``.

    A source that does not exist gives no turns, a shorter one all it has.
    """
    openings = paths.select(F.col("conv_id").alias("source"), F.col("path").alias("lead"), F.col("sizes").alias("lead_sizes"))
    cut = turns * DIGEST_BYTES
    return (paths.withColumns({"source": source, "turns": turns, "cut": cut}).join(openings, "source", "left").select(
        "conv_id",
        F.expr("concat(coalesce(substring(lead, 1, cut), X''), substring(path, cut + 1, length(path)))").alias("path"),
        F.expr("concat(coalesce(slice(lead_sizes, 1, turns), array()), slice(sizes, turns + 1, size(sizes)))").alias("sizes")))


class _Tree:
    """A ternary search tree in lists; node 0 is the root, and a node's parent is always older than the node."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.below = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.size, self.members, self.first = [-1], [0], [0], [0], [None]

    def _add(self, code: int, parent: int, size: int) -> int:
        for column, value in ((self.code, code), (self.low, -1), (self.high, -1), (self.below, -1), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.size, size), (self.members, 0), (self.first, None)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], sizes: list[int], members: int, first: int) -> list[int]:
        """Add a path that ``members`` conversations share, the smallest being ``first``; return its nodes, the root first."""
        nodes = [0]
        for code, size in zip(codes, sizes):
            node = nodes[-1]
            at = self.below[node]
            if at < 0:
                at = self.below[node] = self._add(code, node, size)
            while self.code[at] != code:
                side = self.low if code < self.code[at] else self.high
                if side[at] < 0:
                    side[at] = self._add(code, node, size)
                at = side[at]
            nodes.append(at)
        for node in nodes:
            self.members[node] += members
            if self.first[node] is None or first < self.first[node]:
                self.first[node] = first
        return nodes

    def totals(self) -> tuple[list[int], list[int], list[int]]:
        """Per node its children, and the leaves and saved bytes of its subtree."""
        children, leaves, saved = ([0] * len(self.code) for _ in range(3))
        for node in range(len(self.code) - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.size[node]
            if node:
                above = self.parent[node]
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        return children, leaves, saved


def _turns(path: bytes) -> list[bytes]:
    return [path[i: i + DIGEST_BYTES] for i in range(0, len(path), DIGEST_BYTES)]


def _keys(path: bytes) -> list[bytes]:
    """The key of every node on a path, the root first."""
    running, keys = hashlib.sha256(), []
    for turn in [b"", *_turns(path)]:
        running.update(turn)
        keys.append(running.copy().digest()[:DIGEST_BYTES])
    return keys


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that a search tree filled in this order is balanced."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def _shard_nodes(ids: list[int], paths: list[bytes], sizes: list[list[int]]) -> pa.RecordBatch:
    """The trie nodes of conversations in path order, and one row with the shard's first and last path."""
    starts = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]] + [len(paths)]
    distinct = [_turns(paths[i]) for i in starts[:-1]]
    codes = {turn: code for code, turn in enumerate(sorted({t for turns in distinct for t in turns}))}
    tree, ends, shared = _Tree(), {}, {}
    for i in _middle_first(len(distinct)):
        members = ids[starts[i]: starts[i + 1]]
        nodes = tree.insert([codes[t] for t in distinct[i]], sizes[starts[i]], len(members), min(members))
        ends[nodes[-1]] = members
        if i in (0, len(distinct) - 1):
            shared.update(zip(nodes, _keys(paths[starts[i]])))
    columns: dict[str, list] = {name: [] for name in _NODE.names}
    children, leaves, saved = tree.totals()
    for node, above in enumerate(tree.parent):
        members = ends.get(node, [])
        text = ",".join(map(str, members))
        row = (shared.get(node), shared.get(above), tree.first[node], tree.depth[node],
               None if node == 0 or above in shared else tree.first[above], tree.members[node], children[node], leaves[node], saved[node],
               text if node in shared else hashlib.sha256(text.encode()).hexdigest(), members[0] if members else None, None, None, None)
        for column, value in zip(columns.values(), row):
            column.append(value)
    edge = {"conv_id": ids[0], "opens": paths[0], "closes": paths[-1], "sizes": sizes[-1]}
    for name, column in columns.items():
        column.append(edge.get(name))
    return pa.record_batch(columns, schema=_NODE)


def _grow(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of all shards of a task; a shard ends with the conversation that brings it to ``shard_turns``."""
    held: tuple[list, list, list] = ([], [], [])
    turns = 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            for column, value in zip(held, row):
                column.append(value)
            turns += len(row[2]) + 1
            if turns >= shard_turns:
                yield _shard_nodes(*held)
                held, turns = ([], [], []), 0
    if held[0]:
        yield _shard_nodes(*held)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring shards both counted for each node they share, as amounts to add."""
    for batch in batches:
        for closes, opens, sizes in zip(*[c.to_pylist() for c in batch.columns]):
            shared = 0
            for a, b in zip(_turns(closes), _turns(opens)):
                if a != b:
                    break
                shared += 1
            saved = [0]
            for size in reversed(sizes[:shared]):
                saved.append(saved[-1] + size)
            again = saved[::-1]  # per depth from 1 on; the root adds no text of its own
            again = [again[0], *again[:-1]]
            yield pa.record_batch({
                "key": pa.array(_keys(closes)[: shared + 1], pa.binary()),
                "n_children": pa.array([-1] * shared + [0], pa.int64()),
                "n_leaves": pa.array([-int(len(closes) == shared * DIGEST_BYTES)] * (shared + 1), pa.int64()),
                "saved_tokens": pa.array(again, pa.int64())})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 over the ends of each key, of rows in the order of keys and ends."""
    last, running = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.record_batch({"key": pa.array([last], pa.binary()), "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == last:
                running.update(b",")
            else:
                if last is not None:
                    yield done()
                last, running = key, hashlib.sha256()
            running.update(ends.encode())
    if last is not None:
        yield done()


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``paths`` (conv_id, path, sizes), the empty one included.

    Output: conv_id (smallest member), depth, parent_conv_id (smallest member of
    the opening one turn shorter), n_convs (members), n_children, n_leaves and
    saved_tokens (over the subtree: text bytes that members share with one
    another), and ends_sha256 (over the ids of members that end there).  No
    conversations give no rows.
    """
    spark = paths.sparkSession
    ordered = written(spark, paths.select("conv_id", "path", "sizes"), "conversation-paths").repartitionByRange("path", "conv_id")
    nodes = written(spark, ordered.sortWithinPartitions("path", "conv_id").mapInArrow(
        partial(_grow, shard_turns=shard_turns), _NODE_SQL), "trie-nodes")
    edges, nodes = nodes.where("opens IS NOT NULL"), nodes.where("opens IS NULL")

    # One row per shard: a shard's last path beside the next one's first.
    neighbours = edges.select("closes", F.lead("opens").over(Window.orderBy("opens", "conv_id")).alias("next"), "sizes")
    twice = neighbours.where("next IS NOT NULL").mapInArrow(
        _counted_twice, "key binary, n_children long, n_leaves long, saved_tokens long")
    parts = nodes.where("key IS NOT NULL")
    hashed = (parts.where("ends_from IS NOT NULL").select("key", "ends", "ends_from").repartition("key")
              .sortWithinPartitions("key", "ends_from").select("key", "ends").mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    merged = parts.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _SUMS])
    merged = written(spark, merged.join(hashed, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))),
                     "shared-trie-nodes")

    inner = nodes.where("key IS NULL").withColumnRenamed("ends", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    below = inner.where("parent_key IS NOT NULL").drop("parent_conv_id").select("parent_key", *[c for c in columns if c != "parent_conv_id"])
    parents = small_side(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    below = below.unionByName(merged.drop("key")).join(parents, "parent_key", "left")
    return inner.where("parent_key IS NULL").select(columns).unionByName(below.select(columns))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of ``conversations`` (conv_id, turn, role, text), see :func:`prefix_nodes`."""
    return prefix_nodes(turn_paths(conversations))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the ``conversations`` table after each fifth conversation lent its opening to the four that follow."""
    paths = written(spark, turn_paths(read_table(spark, data_dir, "conversations")), "turn-paths")
    turns = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int")
    return prefix_nodes(with_openings(paths, F.col("conv_id") - F.col("conv_id") % 5, turns))
