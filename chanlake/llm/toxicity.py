"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is described by which n-grams (runs of 4 to 6 UTF-8 bytes, A to Z in
lower case) it contains, hashed to a fixed number of features.  Each feature
counts as the log ratio of its frequency in toxic and in clean training texts,
and a logistic regression weighs the scaled features.  Only features that are
clearly more frequent in toxic texts are used, so a long clean text does not
gather a high score from many faint ones.

The classifier is fitted on at most ``FIT_ROWS`` labelled documents, those
whose doc_ids hash lowest.  Scoring covers every text from start to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.batches import pieces
from chanlake.llm.words import text_bytes
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

GRAM_BYTES = (4, 5, 6)
FEATURES = 1 << 19
SPAN_BYTES = 1 << 16
HELD_PAIRS = 1 << 20
FIT_ROWS = 20_000
FIT_TASKS = 8
LEAST_Z = 5.0
LEAST_LOG_RATIO = 1.5
REJECT_SCORE = 0.7
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs of all texts; with ``wanted``, only features marked there.

    The texts' bytes are read in spans that overlap by less than an n-gram, so
    memory does not grow with the length of a text.
    """
    raw, at = text_bytes(texts)
    found, n_found = [np.empty(0, np.int64)], 0
    for start in range(0, len(raw), SPAN_BYTES):
        span = raw[start: start + SPAN_BYTES + max(GRAM_BYTES) - 1]
        lower = np.where((span >= 65) & (span <= 90), span + 32, span).astype(np.uint64)
        text = np.repeat(np.arange(len(at) - 1), np.diff(np.clip(at - start, 0, len(span))))
        for size in GRAM_BYTES:
            n = min(len(span) - size + 1, SPAN_BYTES)
            if n <= 0:
                continue
            gram = lower[:n].copy()
            for k in range(1, size):
                gram |= lower[k: k + n] << np.uint64(8 * k)
            feature = ((gram + np.uint64(size << 56)) * _MULTIPLIER >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)
            keep = text[:n] == text[size - 1: size - 1 + n]
            if wanted is not None:
                keep &= wanted[feature]
            found.append(_distinct([text[:n][keep] * FEATURES + feature[keep]]))
            n_found += len(found[-1])
        if n_found > HELD_PAIRS:
            found = [_distinct(found)]
            n_found = 0
    both = _distinct(found)
    return both // FEATURES, both % FEATURES


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    every = np.concatenate(parts)
    every.sort()
    return every[np.diff(every, prepend=-1) > 0]


@dataclass
class Classifier:
    """Weights per feature (zero where a feature is not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic; a text without known features gets the intercept's."""
        text, feature = features(texts, self.weights != 0)
        total = np.bincount(text, self.weights[feature], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many clean and toxic texts each feature occurs, and how many texts of each kind there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros((2, FEATURES), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                toxic = piece.column("toxic").to_numpy()
                text, feature = features(piece.column("text"))
                for kind in (0, 1):
                    found[kind] += np.bincount(feature[toxic[text] == kind], minlength=FEATURES).astype(np.int32)
                    texts[kind] += (toxic == kind).sum()
        yield pa.record_batch({"found": [found.tobytes()], "texts": [texts.tobytes()]})

    found, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
    for row in sample.mapInArrow(run, "found binary, texts binary").toLocalIterator():
        found += np.frombuffer(row["found"], np.int32).reshape(2, -1)
        texts += np.frombuffer(row["texts"], np.int64)
    return found, texts


def _regress(text: np.ndarray, value: np.ndarray, column: np.ndarray, toxic: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression over sparse rows by accelerated gradient steps with an L2 penalty."""
    weights = ahead = np.zeros(width)
    intercept = ahead_b = float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    norms = np.bincount(text, value * value, minlength=len(toxic)) + 1
    step, penalty = 4.0 * len(toxic) / max(norms.sum(), 1.0), 1e-4
    for turn in range(200):
        z = np.bincount(text, ahead[column] * value, minlength=len(toxic)) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic
        slope = np.bincount(column, error[text] * value, minlength=width) / max(len(toxic), 1) + penalty * ahead
        new, new_b = ahead - step * slope, ahead_b - step * error.sum() / max(len(toxic), 1)
        push = turn / (turn + 3)
        ahead, ahead_b = new + push * (new - weights), new_b + push * (new_b - intercept)
        weights, intercept = new, new_b
    return weights, intercept


def fit(sample: DataFrame) -> Classifier:
    """A classifier from a bounded table of (text, toxic); without both kinds of texts it knows no feature."""
    found, texts = _counts(sample)
    share = (found + 0.5) / (texts[:, None] + 1)
    pooled = (found.sum(axis=0) + 1) / (texts.sum() + 2)
    ratio = np.log(share[1] / share[0])
    z = (share[1] - share[0]) / np.sqrt(pooled * (1 - pooled) * (1 / max(texts[0], 1) + 1 / max(texts[1], 1)))
    chosen = (z >= LEAST_Z) & (ratio >= LEAST_LOG_RATIO) & (texts.min() > 0)
    ratio[~chosen] = 0
    column = np.cumsum(chosen) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                text, feature = features(piece.column("text"), chosen)
                rows = np.split(column[feature].astype(np.int32), np.searchsorted(text, np.arange(1, piece.num_rows)))
                yield pa.record_batch({"toxic": piece.column("toxic"), "columns": pa.array([r.tobytes() for r in rows], pa.binary())})

    toxic, text, columns = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for row in sample.mapInArrow(run, "toxic int, columns binary").toLocalIterator():
        columns.append(np.frombuffer(row["columns"], np.int32))
        text.append(np.full(len(columns[-1]), len(toxic)))
        toxic.append(row["toxic"])
    columns = np.concatenate(columns)
    weights, intercept = _regress(np.concatenate(text), ratio[chosen][columns], columns, np.array(toxic, float), int(chosen.sum()))
    ratio[chosen] *= weights
    return Classifier(ratio.astype(np.float32), intercept)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in three, by the CRC-32 of its doc_id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Classifier:
    """A classifier from the texts of ``docs`` and the flags (doc_id, toxic) of ``labels``, held-out labels left out.

    Labels without a doc_id or flag teach nothing.  At most ``rows`` labels are
    used, which bounds what is broadcast to find their texts.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return fit(written(docs.sparkSession, sample.repartition(FIT_TASKS), "toxicity-sample"))


def score_texts(docs: DataFrame, classifier: Classifier, column: str = "score") -> DataFrame:
    """``docs`` with a column ``column`` that holds the toxicity of each whole text; NULL texts count as empty.

    An earlier column of that name is replaced.
    """
    docs = docs.drop(column)
    shared, at = docs.sparkSession.sparkContext.broadcast(classifier), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                score = pa.array(shared.value.score(piece.column(at)), pa.float64())
                yield pa.RecordBatch.from_arrays([*piece.columns, score], [*piece.schema.names, column])

    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0)).schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = train(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= REJECT_SCORE, 1).otherwise(0).alias("predicted"))
