"""Bloom filters over 64-bit hashes that also know which bits were set twice.

A filter has two bit planes: a bit of ``once`` is set when some hash maps to
it, a bit of ``twice`` when at least two rows do.  Filters over separate rows
merge bit by bit, so each task fills its own.  A hash held by two or more rows
always has all its bits in ``twice``; a hash held by one row seldom has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

HASHES = 4
BLOCK_BYTES = 1 << 13
_STEPS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bit numbers of each hash, one row per hash function; ``bits`` is a power of two."""
    shift = np.uint64(64 - (bits.bit_length() - 1))
    return (hashes.astype(np.uint64)[None, :] * _STEPS[:, None]) >> shift


def contains(plane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """TRUE for each hash whose bits are all set in the packed bit plane."""
    at = places(hashes, len(plane) * 8)
    return ((plane[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def bits_for(n: int, bits_per_row: int, most: int) -> int:
    """A power of two of at least ``n * bits_per_row`` bits, within 65536 and ``most``."""
    return min(max(1 << 16, 1 << max(0, n * bits_per_row - 1).bit_length()), most)


def _add(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    at, rows = np.unique(places(hashes, len(once) * 8), return_counts=True)
    byte, bit = (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)
    again = (rows > 1) | ((once[byte] & bit) > 0)
    np.bitwise_or.at(twice, byte[again], bit[again])
    np.bitwise_or.at(once, byte, bit)


def build(hashes: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The packed planes (once, twice) over the 64-bit integers in the only column of ``hashes``.

    Each task sends the blocks of its own filter that hold any bit; blocks are
    merged on the executors, so the driver receives two planes of ``bits``
    bits in all, however many tasks there were.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            _add(once, twice, batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64))
        used = np.flatnonzero(once.reshape(-1, BLOCK_BYTES).any(axis=1))
        for block in used.tolist():
            cut = slice(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
            yield pa.record_batch({"block": [block], "once": [once[cut].tobytes()], "twice": [twice[cut].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, block = np.zeros(BLOCK_BYTES, np.uint8), np.zeros(BLOCK_BYTES, np.uint8), 0
        for batch in batches:
            for row in batch.to_pylist():
                block, seen = row["block"], np.frombuffer(row["once"], np.uint8)
                twice |= np.frombuffer(row["twice"], np.uint8) | (once & seen)
                once |= seen
        yield pa.record_batch({"block": [block], "once": [once.tobytes()], "twice": [twice.tobytes()]})

    schema = "block long, once binary, twice binary"
    planes = np.zeros((2, bits // 8), np.uint8)
    for row in hashes.mapInArrow(fill, schema).groupBy("block").applyInArrow(merge, schema).toLocalIterator():
        cut = slice(row["block"] * BLOCK_BYTES, (row["block"] + 1) * BLOCK_BYTES)
        planes[0, cut], planes[1, cut] = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
    return planes[0], planes[1]


def mark(df: DataFrame, column: str, plane: np.ndarray, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: whether the plane may hold the 64-bit integer in ``column``."""
    shared = df.sparkSession.sparkContext.broadcast(plane)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.schema.get_field_index(column))
            found = contains(shared.value, hashes.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, flag])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(flag, BooleanType())]))
