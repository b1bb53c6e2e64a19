"""Exact Jaccard join of word-shingle sets by partition signatures.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Sets of similar size then differ in at most k
elements, where k follows from the size band.  The hash space of shingles is
cut into 2(k + 1) partitions; a linked pair agrees on at least k + 2 of them,
so if each set is described by one signature per partition and keeps only the
k + 1 signatures that are rarest in the corpus, a linked pair still shares one
of those.  Dropping the most frequent signatures drops the ones that consist
of boilerplate only, or of nothing.  A set signs for its own size band and for
the next, so pairs across a band limit meet as well.

Equal sets are one node from the start.  Sets that share a signature are first
compared with one representative of the signature; what links there is one
component, and only pairs across the components that remain are compared with
one another.  So a large group of copies costs linear work, and no link that
joins two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import bloom
from chanlake.llm.batches import pieces, sorted_runs
from chanlake.llm.words import mix, shingle_sets
from chanlake.operators.components import connected_components
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

SIMILAR_PERCENT = 80
FREQUENT_SIGNATURES = 1 << 20
COUNTED_AT_ONCE = 1 << 22
BLOCK_NODES = 512
UNIT_ROWS = 1 << 14
SENT_AT_ONCE = 1 << 17
UNIT = ["low", "blocks", "part", "x", "y"]
_SIGNATURE_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache
def _band_limits(percent: int) -> np.ndarray:
    """The smallest set size of each band; a band's largest size is below its smallest / similarity."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def signatures(shingles: np.ndarray, percent: int = SIMILAR_PERCENT) -> Iterator[tuple[np.ndarray, int]]:
    """For the set's own size band and the next: all partition signatures, and how many of them to keep."""
    limits = _band_limits(percent)
    own = int(np.searchsorted(limits, len(shingles), side="right")) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    for band in (own, own + 1):
        most = int(limits[band + 1]) - 1
        differ = 2 * most * (100 - percent) // (100 + percent)
        parts = 2 * (differ + 1)
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        at = np.concatenate(([0], np.searchsorted(shingles, cuts), [len(shingles)]))
        salt = np.arange(parts, dtype=np.uint64) * _SIGNATURE_STEP + np.uint64(band << 40)
        yield mix(sums[at[1:]] - sums[at[:-1]] + salt), differ + 1


def _rarest(found: np.ndarray, keep: int, frequent: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """``keep`` signatures, frequent ones last, in one order for the whole corpus.

    ``frequent`` lists known signatures in ascending order and ``uses`` how often each occurs.
    """
    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
    count = np.where(frequent[at] == found, uses[at], 0)
    if not count.any():
        return found[np.argpartition(found, keep - 1)[:keep]]
    return found[np.lexsort((found, count))[:keep]]


def _describe(docs: DataFrame, percent: int) -> DataFrame:
    """Per row its doc_id, set size, set key and sketch; in rows without a size, signatures seen again and how often.

    Signatures are counted in runs of bounded length, where a copy counts once
    per task, so a task holds few of them at any time.
    """

    def recurring(found: list[np.ndarray]) -> pa.RecordBatch:
        signature, uses = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        signature, uses = signature[uses > 1], uses[uses > 1]
        none = pa.nulls(len(uses), pa.int64())
        return pa.record_batch({"doc_id": none, "n_shingles": none, "node": none, "sketch": pa.nulls(len(uses), pa.binary()),
                                "signature": signature.view(np.int64), "uses": uses.astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        held: list[np.ndarray] = []
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column(1))
                nodes = [set_key(s) if len(s) else None for s in sets]
                for s, node in zip(sets, nodes):
                    if node is not None and node not in done:
                        done.add(node)
                        held.extend(found for found, _ in signatures(s, percent))
                none = pa.nulls(len(sets), pa.int64())
                yield pa.record_batch({
                    "doc_id": piece.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array(nodes, pa.int64()), "sketch": pa.array([_sketch(s) for s in sets], pa.binary()),
                    "signature": none, "uses": none})
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield recurring(held)
                    held = []
        yield recurring(held)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, sketch binary, signature long, uses long")


def _frequent(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent signatures of the corpus, at most FREQUENT_SIGNATURES, and their counts.

    The list only orders signatures; which ones it holds never changes a result.
    """
    top = (described.where("signature IS NOT NULL").groupBy("signature").agg(F.sum("uses").alias("uses"))
           .where(F.col("uses") > 3).orderBy(F.desc("uses")).limit(FREQUENT_SIGNATURES).toArrow())
    signature = top.column("signature").to_numpy().view(np.uint64)
    order = np.argsort(signature)
    if len(order) == 0:
        return np.zeros(1, np.uint64), np.zeros(1, np.int64)
    return signature[order], top.column("uses").to_numpy()[order]


def _postings(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """The kept signatures of every set, once per task and set."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for piece in pieces(batch):
                kept, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for s in shingle_sets(piece.column(0)):
                    if len(s) and (node := set_key(s)) not in done:
                        done.add(node)
                        for found, keep in signatures(s, percent):
                            kept.append(_rarest(found, keep, *shared.value))
                            nodes.append(np.full(keep, node))
                yield pa.record_batch({"signature": np.concatenate(kept).view(np.int64),
                                       "node": np.concatenate(nodes)})

    return docs.select("text").mapInArrow(run, "signature long, node long")


def _sketch(s: np.ndarray) -> bytes:
    """Whether each slice of the hash space holds an odd number of elements, as packed bits.

    Two sketches differ in no more bits than their sets differ in elements.
    A sketch has about four bits per element, so large sets stay comparable.
    """
    bits = max(1024, 1 << (4 * len(s) - 1).bit_length())
    counts = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch as it would be with ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """The shingle set of each needed node (doc_id, node), as (node, shingles).

    A Bloom filter over the needed doc_ids thins the texts out first, so the
    join that follows moves few others.
    """
    rows = needed.count()
    once, _ = bloom.build(needed.select("doc_id"), bloom.bits_for(rows, 16, 1 << 30))
    shared = docs.sparkSession.sparkContext.broadcast(once)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for piece in pieces(batch.filter(pa.array(bloom.contains(shared.value, ids)))):
                sets = shingle_sets(piece.column(1))
                yield pa.record_batch({
                    "doc_id": piece.column(0), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, shingles binary").join(needed, "doc_id").drop("doc_id")


def _may_link(a: np.ndarray, b: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """FALSE where the sketches alone prove that two sets of ``total`` elements together are too different."""
    apart = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    return apart * (100 + percent) <= total * (100 - percent)


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough.

    Sketches rule out most pairs; shingle sets are made and moved for the rest
    only, and compared exactly.
    """
    spark = docs.sparkSession

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist()
                near = []
                for n, x, y in zip(total, batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist()):
                    size = min(len(x), len(y))
                    near.append(_may_link(_folded(x, size), _folded(y, size), n, percent))
                yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                keep = []
                for x, y in zip(piece.column("shingles_a").to_pylist(), piece.column("shingles_b").to_pylist()):
                    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    near = written(spark, pairs.join(side(nodes, "a", "size", "sketch"), "a").join(side(nodes, "b", "size", "sketch"), "b")
                   .mapInArrow(sift, "a long, b long"), "near-pairs")
    ends = near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))).distinct()
    sets = written(spark, _sets(docs, nodes.select("doc_id", "node").join(ends, "node")), "sets")
    return (near.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
            .mapInArrow(compare, "a long, b long"))


def _open_pairs(shared: DataFrame, labels: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a signature, lie in different components and were never compared.

    Large signatures are cut into blocks of nodes, and each pair of blocks is
    compared on its own, so no task holds more than two blocks at a time.
    Signatures of one component that have as many blocks meet in one unit of
    work, where a pair that shares several of them is found once; a component
    with more than UNIT_ROWS rows for a pair of blocks is spread over several
    units by signature.  Only pairs that the sketches cannot rule out are
    returned.
    """
    placed = shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_ = written(shared.sparkSession, placed.groupBy("signature").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("nodes"),
    ).where((F.col("low") < F.col("high")) & (F.col("nodes") > 2)).select(
        "signature", "low", "nodes"), "open-signatures")
    blocks = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("nodes") / BLOCK_NODES, F.lit(1.0))))).cast("int")
    open_ = open_.withColumn("blocks", blocks)
    parts = open_.groupBy("low", "blocks").agg(
        F.ceil(2 * F.sum("nodes") / F.col("blocks") / UNIT_ROWS).alias("parts"))
    open_ = open_.join(parts, ["low", "blocks"]).select(
        "signature", "low", "blocks", F.pmod(F.xxhash64("signature"), "parts").alias("part"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = (placed.join(open_, "signature").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*UNIT[:3], "signature", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                     "block", "node", "rep", "label")
             .join(nodes.select("node", "size", "sketch"), "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()
        for unit in sorted_runs(batches, [*UNIT, "signature"]):
            if len(sent) > SENT_AT_ONCE:
                yield _pairs(sent)
                sent.clear()
            node, label, size, where = (unit.column(n).to_numpy() for n in ("node", "label", "size", "block"))
            sketches, rep = unit.column("sketch").to_pylist(), unit.column("rep")[0].as_py()
            sketch = np.stack([_folded(k, min(map(len, sketches))) for k in sketches])
            x, y = unit.column("x")[0].as_py(), unit.column("y")[0].as_py()
            for i in np.flatnonzero((where == x) & (node != rep)).tolist():
                ask = np.flatnonzero((where == y) & (label != label[i]) & (node != rep)
                                     & ((node > node[i]) if x == y else True))
                if len(ask):
                    near = ask[_may_link(sketch[ask], sketch[i][None, :], size[ask] + size[i], percent)]
                    sent.update((min(node[i], n), max(node[i], n)) for n in node[near])
        yield _pairs(sent)

    return (units.repartition(*UNIT).sortWithinPartitions(*UNIT, "signature")
            .mapInArrow(run, "a long, b long").distinct())


def _pairs(found: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()),
                            "b": pa.array([b for _, b in found], pa.int64())})


def similar_documents(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The link component of every row of ``docs`` (doc_id, text).

    Output: doc_id, n_shingles (distinct shingles of the document) and
    component_id, the smallest doc_id that can be reached over links of at
    least ``percent`` similarity, the document itself included.  A document
    without words (NULL and empty texts too) has no shingles and is linked with
    nothing.  Rows that repeat a doc_id count as separate documents, other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    described = written(spark, _describe(docs, percent), "documents")
    rows = described.where("n_shingles IS NOT NULL")
    nodes = written(spark, rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")), "nodes")

    same = Window.partitionBy("signature")
    shared = written(
        spark, _postings(docs, _frequent(described), percent)
        .select("signature", "node", F.min("node").over(same).alias("rep"), F.max("node").over(same).alias("last"))
        .where(F.col("rep") < F.col("last")).select("signature", "node", "rep").distinct(), "signatures")
    stars = shared.where(F.col("node") != F.col("rep")).select(F.col("rep").alias("a"), F.col("node").alias("b"))
    links = written(spark, _links(stars.distinct(), nodes, docs, percent), "links")
    labels = written(spark, connected_components(links), "labels")
    more = written(spark, _links(_open_pairs(shared, labels, nodes, percent), nodes, docs, percent), "more-links")
    labels = connected_components(links.unionByName(more))

    lowest = (nodes.select("node", "doc_id").join(labels, "node", "left")
              .withColumn("label", F.coalesce("label", "node")))
    lowest = lowest.join(lowest.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label")
    return rows.select("doc_id", "n_shingles", "node").join(lowest.select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
