"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of characters other than space and the control characters
9 to 13; A to Z are lower-cased.  All functions work on the UTF-8 bytes of a
whole Arrow batch at once, so their cost is a few NumPy passes per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text (one more than texts).

    NULL texts count as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _MULTIPLIER, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, in order, and the offset of each text's first word (one more than texts).

    ``separators`` marks the bytes that end a word; it must not mark any above 127.
    """
    raw, at = text_bytes(texts)
    if len(raw) == 0:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~separators[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < len(raw)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    offsets = np.searchsorted(starts, at)
    if len(starts) == 0:
        return np.empty(0, np.uint64), offsets
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    word = np.cumsum(first, dtype=np.int32) - 1
    place = np.arange(len(raw), dtype=np.int64) - starts[np.maximum(word, 0)]
    place[~inside] = 0
    codes = _BYTE_CODES[lower] * _powers(int(place.max()) + 1)[place]
    codes[~inside] = 0
    return mix(np.add.reduceat(codes, starts)), offsets


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, at = word_hashes(texts)
    seeds = _powers(width + 1)[1:]
    n = len(words)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled[: max(n - k, 0)] += words[k:] * seeds[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolled[a: b - width + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            out.append(mix(np.array([(words[a:b] * seeds[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
