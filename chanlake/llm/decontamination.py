"""Finds benchmark passages in documents by spaced seeds, tolerating replaced words.

A window of 13 words is hashed under six fixed masks.  The positions of the
window form four interleaved groups, and each mask ignores two of them, so a
passage with up to two replaced words in the window still agrees under one
mask.  Each hit is then verified: both texts are aligned at the hit, and the
overlap is extended to both sides while at least four fifths of its words agree.

Benchmark windows are shared with the tasks in blocks of bounded size, one pass
over the documents per block, so neither side has to be small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chanlake.llm.batches import pieces
from chanlake.llm.words import NOT_ALPHANUMERIC, mix, word_hashes
from chanlake.sources.tables import read_table

WINDOW_WORDS = 13
MATCHED_PERCENT = 80
GROUPS = 4
MASKS = list(combinations(range(GROUPS), 2))
BLOCK_WORDS = 1 << 19
_PLACE_CODES = np.random.default_rng(5).integers(1, 2**63, WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)
_FILTER_BITS = 24


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes that ignore case and punctuation, and the offset of each text's first word."""
    return word_hashes(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """Under each mask, the hash of the window that starts at each word."""
    n = len(words) - WINDOW_WORDS + 1
    if n <= 0:
        return
    groups = [sum(words[k: k + n] * _PLACE_CODES[k] for k in range(g, WINDOW_WORDS, GROUPS)) for g in range(GROUPS)]
    for number, kept in enumerate(MASKS):
        yield mix(sum(groups[g] for g in kept) + np.uint64(number))


class _Block:
    """Benchmark items with their seeds in ascending order."""

    def __init__(self, ids: list, words: np.ndarray, at: np.ndarray) -> None:
        self.ids, self.words, self.at = ids, words, at
        item = np.repeat(np.arange(len(ids)), np.diff(at))
        found, place = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for hashes in seeds(words):
            inside = np.flatnonzero(item[: len(hashes)] == item[WINDOW_WORDS - 1:])
            found.append(hashes[inside])
            place.append(inside)
        found, place = np.concatenate(found), np.concatenate(place)
        order = np.argsort(found, kind="stable")
        self.seeds, self.places, self.items = found[order], place[order], item
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def overlaps(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word in the text, words, agreeing words) of each verified overlap."""
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        hits = [np.empty((0, 4), np.int64)]
        for hashes in seeds(words):
            maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
            maybe = maybe[text[maybe] == text[maybe + WINDOW_WORDS - 1]]
            low, high = (np.searchsorted(self.seeds, hashes[maybe], side) for side in ("left", "right"))
            each = high - low
            word = np.repeat(maybe, each)
            place = self.places[np.arange(each.sum()) + np.repeat(low - np.cumsum(each) + each, each)]
            hits.append(np.stack((text[word], self.items[place], word - place, word), axis=1))
        # Along one alignment of a text and an item, a hit inside an overlap found before tells nothing new.
        last, end = None, 0
        for t, item, shift, word in np.unique(np.concatenate(hits), axis=0).tolist():
            if (t, item, shift) != last:
                last, end = (t, item, shift), int(at[t])
            if word >= end:
                found = self._verify(words, end, int(at[t + 1]), word, item, word - shift)
                if found:
                    first, n_words, n_matched = found
                    end = first + n_words
                    yield t, item, first - int(at[t]), n_words, n_matched

    def _verify(self, words, start, end, w, item, place) -> tuple[int, int, int] | None:
        """The overlap around a hit as (first word, words, agreeing words), within the words from ``start`` to ``end``."""
        before = min(w - start, place - self.at[item])
        after = min(end - w, self.at[item + 1] - place)
        same = words[w - before: w + after] == self.words[place - before: place + after]
        window = same[before: before + WINDOW_WORDS]
        if 100 * window.sum() < MATCHED_PERCENT * WINDOW_WORDS:
            return None
        right = _reach(same[before + WINDOW_WORDS:], int(window.sum()))
        left = _reach(same[:before][::-1], int(same[before: before + WINDOW_WORDS + right].sum()), right)
        agree = np.flatnonzero(same[before - left: before + WINDOW_WORDS + right])  # replaced words at the ends are not part of it
        return int(w - left + agree[0]), int(agree[-1] - agree[0]) + 1, len(agree)


def _reach(same: np.ndarray, matched: int, beside: int = 0) -> int:
    """How far an overlap extends over ``same`` while enough of all its words agree; it ends with one that does."""
    total = WINDOW_WORDS + beside + np.arange(1, len(same) + 1)
    good = np.flatnonzero(same & (100 * (matched + np.cumsum(same)) >= MATCHED_PERCENT * total))
    return int(good[-1]) + 1 if len(good) else 0


def _blocks(benchmark: DataFrame) -> Iterator[_Block]:
    """The benchmark (item_id, text) in blocks of about BLOCK_WORDS words, read one partition at a time."""
    ids, words, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        found, _ = plain_words(pa.array([row["text"]], pa.string()))
        if len(found) >= WINDOW_WORDS:
            ids.append(row["item_id"])
            words.append(found)
            size += len(found)
        if size >= BLOCK_WORDS:
            yield _Block(ids, np.concatenate(words), np.cumsum([0, *map(len, words)]))
            ids, words, size = [], [], 0
    if ids:
        yield _Block(ids, np.concatenate(words), np.cumsum([0, *map(len, words)]))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text), one row per overlap.

    Output: doc_id, item_id, first_word (position of the overlap in the
    document), n_words and n_matched.  Benchmark items (item_id, text) of fewer
    than 13 words are too short to tell from ordinary phrases and match
    nothing, as do NULL and empty texts.  Equal rows on either side are reported
    each.  Other columns are ignored.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, n_matched long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch):
                    ids = piece.column(0).to_pylist()
                    rows = [(ids[t], shared.value.ids[item], *rest)
                            for t, item, *rest in shared.value.overlaps(*plain_words(piece.column(1)))]
                    columns = zip(*rows) if rows else [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "n_words", "n_matched"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text overlaps no benchmark item, with all their columns."""
    at = docs.columns.index("text")
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch):
                    clean = np.ones(piece.num_rows, bool)
                    clean[[t for t, *_ in shared.value.overlaps(*plain_words(piece.column(at)))]] = False
                    yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
