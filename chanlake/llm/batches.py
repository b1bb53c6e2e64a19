"""Run NumPy and Arrow functions over the rows of a DataFrame in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` each; a longer row is a piece of its own."""
    if batch.num_rows == 0:
        return
    size = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False)
               for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_large_string(c.type)
               or pa.types.is_binary(c.type) or pa.types.is_large_binary(c.type))
    if isinstance(size, int):
        yield batch
        return
    start, held = 0, 0
    for i, n in enumerate(size.tolist()):
        if held and held + n > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    yield batch.slice(start)


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows that agree in the integer columns ``keys``, of batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
