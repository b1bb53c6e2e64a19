"""Aligns the tokens of two tokenizers over the bytes they cover.

Tokens of the two sides link where their byte ranges overlap, and linked tokens
form groups that end where both sides end a token.  Groups are found by pointer
jumping: every token points to the farthest-right token that overlaps it, and
successors are doubled until each token knows the last one of its group.

The corpus then tells which pairs of ids belong together: the number of
documents that hold each pair linked.  Tasks tally pairs before they are
shuffled; the tallies are shared with the tasks in blocks of bounded size, and
every document adds up what it finds in each block.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.store import written
from chanlake.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level BPE cuts a text before it merges bytes.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = "▁"
SEGMENT_CHARS = 1 << 18
TALLIED_AT_ONCE = 1 << 21
PAIRS_PER_BLOCK = 1 << 23
_SIDE_BITS = 32
_SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")


def _byte_entry() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class TokenizerFiles:
    """The contents of a byte-level BPE file (JSON) and of a SentencePiece model."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str) -> TokenizerFiles:
        with open(os.path.join(folder, BYTE_FILE), "rb") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            return cls(a.read(), b.read())


@dataclass
class Alignment:
    """Two token sequences over one text; groups as text, links as sorted pairs of ids in one number each."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: np.ndarray


class Aligner:
    """Tokenizes texts both ways and aligns the tokens."""

    def __init__(self, files: TokenizerFiles) -> None:
        entry = _byte_entry()
        vocabulary = json.loads(files.byte_level)["model"]["vocab"]
        ranks = {bytes(map(entry.__getitem__, token)): i for token, i in vocabulary.items() if entry.keys() >= set(token)}
        self._a = tiktoken.Encoding("byte-level", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(WORD_START, " ").encode()
                        for i in range(self._b.get_piece_size()) for p in [self._b.id_to_piece(i)]]
        self._sizes = [np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes)]
        most = max(len(self.a_bytes), len(self.b_bytes))
        self._inner, self._a_last, self._b_last = (np.array([f"{i}{c}" for i in range(most)], "S") for c in ",|;")
        # Both tokenizers start a new token at a single space between words, unless a piece spans it.
        self._cuts = not any(b" " in piece.lstrip(b" ") for piece in self.b_bytes)

    def segments(self, text: str) -> Iterator[str]:
        """A long text in parts that are tokenized alike on their own; each but the first starts with a space."""
        start = 0
        while self._cuts and (cut := _SAFE_CUT.search(text, start + SEGMENT_CHARS)):
            yield text[start: cut.start()]
            start = cut.start()
        yield text[start:]

    def align(self, text: str | None) -> Alignment | None:
        """The alignment of a text after a space; None where a side does not give back that text's bytes, or it is empty."""
        if not text:
            return None
        parts = []
        for segment in self.segments(" " + text):
            a, b = self._a.encode_ordinary(segment), self._b.encode(segment[1:])
            raw = segment.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
                return None
            parts.append(self._align(np.array(a), np.array(b)))
        if len(parts) == 1:
            return parts[0]
        return Alignment(*[sum(getattr(p, n) for p in parts) for n in ("n_a", "n_b", "n_groups")],
                         b";".join(p.groups for p in parts), np.sort(np.concatenate([p.links for p in parts])))

    def _align(self, a: np.ndarray, b: np.ndarray) -> Alignment:
        ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, (a, b)))
        over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        last_a, last_b = ends_b[over_a] == ends_a, ends_a[over_b] == ends_b
        after = np.concatenate((np.where(last_a, np.arange(len(a)), len(a) + over_a), over_b))
        while (further := after[after]).tobytes() != after.tobytes():
            after = further
        group = (np.cumsum(last_a) - 1)[after]  # the last token of every group is one of side a
        group_a, group_b = group[: len(a)], group[len(a):]
        until_a, until_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
        out = np.empty(len(group), self._inner.dtype)
        out[np.arange(len(a)) + np.concatenate(([0], until_b))[group_a]] = np.where(last_a, self._a_last[a], self._inner[a])
        out[np.arange(len(b)) + until_a[group_b]] = np.where(last_b, self._b_last[b], self._inner[b])

        first = np.searchsorted(ends_b, np.concatenate(([0], ends_a[:-1])), "right")
        each = over_a - first + 1
        other = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - first, each)
        links = np.repeat(a << _SIDE_BITS, each) + b[other]
        return Alignment(len(a), len(b), int(last_a.sum()), out.tobytes().translate(None, b"\0")[:-1], np.sort(links))


def _pack(links: np.ndarray) -> bytes:
    """Sorted numbers in few bytes: their differences, first all high bytes, then the lower ones, compressed."""
    steps = np.diff(links, prepend=0).view(np.uint8).reshape(-1, 8)
    return pa.compress(steps.T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd"), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


class _Tally:
    """Counts numbers and hands the counts out when they become many."""

    def __init__(self) -> None:
        self.new: list[np.ndarray] = []
        self.n_new = 0
        self.pairs, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, distinct: np.ndarray) -> None:
        self.new.append(distinct)
        self.n_new += len(distinct)
        if self.n_new >= TALLIED_AT_ONCE:
            self._merge()

    def _merge(self) -> None:
        pairs, counts = np.unique(np.concatenate([np.empty(0, np.int64), *self.new]), return_counts=True)
        both, n = np.concatenate((self.pairs, pairs)), np.concatenate((self.counts, counts))
        self.pairs, at = np.unique(both, return_inverse=True)
        self.counts = np.bincount(at, n, len(self.pairs)).astype(np.int64)
        self.new, self.n_new = [], 0

    def take(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        """All counts so far, if there are more than ``least``."""
        if not least:
            self._merge()
        if len(self.pairs) > least:
            yield pa.record_batch({"pair": self.pairs, "docs": self.counts})
            self.pairs, self.counts = self.pairs[:0], self.counts[:0]


_NUMBERS = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = pa.schema([*[(c, pa.int64()) for c in _NUMBERS], ("groups_sha256", pa.string()), ("links", pa.binary()),
                      ("pair", pa.int64()), ("docs", pa.int64())])
_FIXED_SQL = ", ".join(f"{c} long" for c in _NUMBERS) + ", groups_sha256 string"


def _with_nulls(batch: pa.RecordBatch) -> pa.RecordBatch:
    have = set(batch.schema.names)
    return pa.record_batch([batch.column(f.name) if f.name in have else pa.nulls(batch.num_rows, f.type) for f in _ALIGNED], schema=_ALIGNED)


def _aligned(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Per document its alignment; in rows without a ``row``, pairs of ids and how many of a task's documents link them."""
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, tally = Aligner(shared.value), _Tally()
        for batch in batches:
            numbers, digests, links = [], [], []
            for text in batch.column(2):
                found = aligner.align(text.as_py())
                if found is None:
                    numbers.append((0, 0, 0, 0))
                    digests.append("")
                    links.append(b"")
                    continue
                tally.add(found.links[np.diff(found.links, prepend=-1) > 0])
                numbers.append((found.n_a, found.n_b, found.n_groups, len(found.links)))
                digests.append(hashlib.sha256(found.groups).hexdigest())
                links.append(_pack(found.links))
            counts = np.array(numbers, np.int64).reshape(-1, 4).T
            yield _with_nulls(pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, counts), pa.array(digests, pa.string()),
                                               pa.array(links, pa.binary())], _ALIGNED.names[:8]))
            yield from map(_with_nulls, tally.take(TALLIED_AT_ONCE))
        yield from map(_with_nulls, tally.take())

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"{_FIXED_SQL}, links binary, pair long, docs long")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """Per pair of ids the number of documents that link it, and whether no pair of its first id has a higher one."""
    pairs = written(aligned.sparkSession, aligned.where("row IS NULL").groupBy("pair").agg(F.sum("docs").alias("docs")), "id-pairs")
    side_a = F.shiftright("pair", _SIDE_BITS).alias("a")
    most = pairs.groupBy(side_a).agg(F.max("docs").alias("most"))  # one row per id of a vocabulary
    return pairs.withColumn("a", side_a).join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _looked_up(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` with the number of best links and the sum of counts over links, as far as ``pairs`` has them."""
    table = pairs.toArrow().sort_by("pair")
    last = np.iinfo(np.int64).max  # never a pair, so that every search ends on an entry
    shared = rows.sparkSession.sparkContext.broadcast((np.append(table["pair"].to_numpy(), last), np.append(table["docs"].to_numpy(), 0),
                                                       np.append(table["best"].to_numpy(), False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, docs, best = shared.value
        for batch in batches:
            found = np.zeros((2, batch.num_rows), np.int64)
            for i, (n, packed) in enumerate(zip(batch.column("n_links").to_pylist(), batch.column("links").to_pylist())):
                if n:
                    links = _unpack(packed, n)
                    at = np.searchsorted(pair, links)
                    at = at[pair[at] == links]
                    found[:, i] = best[at].sum(), docs[at].sum()
            yield pa.record_batch([*batch.columns[:-1], *map(pa.array, found)], [*batch.schema.names[:-1], "n_best", "count_sum"])

    return rows.mapInArrow(run, f"{_FIXED_SQL}, n_best long, count_sum long")


def align_tokens(docs: DataFrame, files: TokenizerFiles, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """How the tokens of two tokenizers align in each row of ``docs`` (doc_id, text).

    Output: doc_id, n_a, n_b (tokens of each side), n_groups, n_links, n_best
    (links whose pair of ids occurs in as many documents as any of its first
    id), count_sum (documents per pair, over the links) and groups_sha256 (of
    the groups as text, ``a1,a2|b1;a3|b2``).  A text that is NULL, empty or not
    given back byte by byte has no tokens: zeros and an empty string.  Rows that
    repeat a doc_id count as separate documents; other columns are ignored.
    """
    aligned = written(docs.sparkSession, _aligned(docs, files), "aligned-tokens")
    pairs = written(docs.sparkSession, _pair_counts(aligned), "pair-counts")
    rows = aligned.where("row IS NOT NULL").drop("pair", "docs")
    blocks = -(-pairs.count() // pairs_per_block) or 1
    out = None
    for block in range(blocks):
        part = _looked_up(rows, pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block))
        out = part if out is None else out.unionByName(part)
    sums = out.groupBy(*_NUMBERS, "groups_sha256").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return sums.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of the ``documents`` table; the vocabularies' folder defaults to TOKENIZER_DIR."""
    files = TokenizerFiles.read(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return align_tokens(read_table(spark, data_dir, "documents"), files)
