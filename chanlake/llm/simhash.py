"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where over half the hashes of its
three-word shingles have it set.  Documents link when their fingerprints differ
in at most RADIUS bits.

Fingerprints are grouped by their population counts: how many bits are set in
each equal part.  Two fingerprints within the radius differ in those counts by
no more than the radius in total, so only tiles of fingerprints with such counts
are compared, all others are skipped.  A tile holds a bounded number of distinct
fingerprints, packed in one value; a pair of tiles is compared with exclusive-or
and bit counts, and yields the links of one star per group that it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.components import connected_components
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
TILE_ROWS = 2048
ROWS_FOR_FINE_TILES = 1 << 24
HASHED_AT_ONCE = 1 << 16
COMPARED_AT_ONCE = 1 << 19
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's three-word shingles, repeats included, as an unsigned number.

    Words lie between white space, A to Z in lower case.  A text of fewer words
    is one shingle; a text without words has the fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1)[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHED_AT_ONCE):
        cut = zip(starts[at: at + HASHED_AT_ONCE], ends[at: at + HASHED_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cut], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row (doc_id, bits) per row of ``docs`` (doc_id, text), the fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "bits": found.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _counts(bits: Column, parts: int) -> Column:
    """The number of set bits of each part, as one number with seven bits per count."""
    width = 64 // parts
    mask = F.lit(-1 if width == 64 else (1 << width) - 1)
    return sum((F.shiftleft(F.bit_count(F.shiftrightunsigned(bits, i * width).bitwiseAND(mask)).cast("long"), 7 * i) for i in range(parts)),
               F.lit(0).cast("long"))


def _steps(parts: int, radius: int) -> list[int]:
    """What to add to packed counts to reach all counts within the radius, one of each opposite pair."""
    moves = {(0,) * parts}
    for _ in range(radius):
        moves |= {(*m[:i], m[i] + d, *m[i + 1:]) for m in moves for i in range(parts) for d in (-1, 1)}
    return sorted(step for m in moves if (step := sum(v << 7 * i for i, v in enumerate(m))) >= 0)


def _tiles(distinct: DataFrame, parts: int, tile_rows: int) -> DataFrame:
    """Packed tiles (counts, first, packed) of fingerprints with equal counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, bits = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.diff(counts)) + 1
            for part in np.split(np.arange(len(bits)), cuts):
                for at in range(0, len(part), tile_rows):
                    tile = bits[part[at: at + tile_rows]]
                    yield pa.record_batch({"counts": counts[part[:1]], "first": tile[:1], "packed": [tile.tobytes()]})

    placed = distinct.select(_counts(F.col("bits"), parts).alias("counts"), "bits")
    return placed.repartitionByRange("counts", "bits").sortWithinPartitions("counts", "bits").mapInArrow(
        run, "counts long, first long, packed binary")


def stars(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 and links (a, b), the smallest node that each can reach."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before, label)
        label = label[label]
        if (label == before).all():
            return label


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            rows = max(COMPARED_AT_ONCE // len(y), 1)
            found = [np.nonzero(np.bitwise_count(x[at: at + rows, None] ^ y) <= radius) for at in range(0, len(x), rows)]
            a = np.concatenate([i + n * rows for n, (i, _) in enumerate(found)])
            b = np.concatenate([j for _, j in found])
            if (x[a] == y[b]).all():
                continue
            both = np.concatenate((x, y)).view(np.int64)
            label = stars(len(both), a, b + len(x))
            keep = both != both[label]
            yield pa.record_batch({"a": both[keep], "b": both[label][keep]})


def links(distinct: DataFrame, radius: int = RADIUS, parts: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints in ``distinct`` (bits) within the radius, directly or over others."""
    spark = distinct.sparkSession
    tiles = written(spark, _tiles(distinct, parts, tile_rows), "tiles")
    near = tiles.withColumn("step", F.explode(F.array(*[F.lit(s).cast("long") for s in _steps(parts, radius)])))
    near = near.select((F.col("counts") + F.col("step")).alias("counts"), "step", F.col("first").alias("other"), F.col("packed").alias("x"))
    pairs = near.join(tiles.withColumnRenamed("packed", "y"), "counts").where("step > 0 OR other <= first").select("x", "y")
    return pairs.mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")


def similar_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The fingerprint and link component of every row of ``docs`` (doc_id, text).

    Output: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over links, the row's own included.
    NULL and empty texts have fingerprint 0 and link like any other.  Rows that
    repeat a doc_id count as separate documents, a NULL doc_id never names a
    component unless all its documents lack one, and other columns are ignored.
    """
    spark = docs.sparkSession
    rows = written(spark, fingerprints(docs), "fingerprints")
    distinct = written(spark, rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    parts = 4 if distinct.count() < ROWS_FOR_FINE_TILES else 8  # finer tiles skip more, but each is sent to more others
    labels = connected_components(links(distinct, radius, parts)).withColumnsRenamed({"node": "bits"})
    placed = distinct.join(labels, "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    lowest = placed.join(placed.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select("bits", "component_id")
    return rows.join(lowest, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the ``documents`` table whose fingerprints are close."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))
