"""Toxicity on held-out labels, and on rows that carry nothing."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chanlake.llm import toxicity
from chanlake.llm.toxicity import Classifier, FEATURES, features, score_texts, toxic_documents, train


def test_held_out_accuracy(spark, data_root):
    data = str(data_root / "sf0.1")
    rows = (toxic_documents(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
            .where("held_out").select("predicted", "toxic", "score").toPandas())
    caught = rows[rows.toxic == 1].predicted.mean()
    wrong = rows[rows.toxic == 0].predicted.mean()
    assert caught > 0.65 and wrong < 0.01  # some of these labels mark texts without any toxic word


def test_held_out_labels_teach_nothing(spark):
    ids = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 3 == 1]
    docs = spark.createDataFrame([(i, f"some plain text {i % 7}" + " vile" * (i % 2)) for i in ids], "doc_id long, text string")
    model = train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert not model.weights.any()


def test_odd_rows_get_the_base_score(spark):
    model = Classifier(np.zeros(FEATURES, np.float32), -1.0)
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", None), (None, "abc", 1.0)], "doc_id long, text string, score double")
    rows = score_texts(docs, model).collect()
    assert len(rows) == 3 and all(abs(r["score"] - 1 / (1 + np.e)) < 1e-9 for r in rows)
    assert score_texts(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    assert not train(docs, labels).weights.any()


def test_features_stay_within_their_text():
    text, feature = features(pa.array(["abcd", "abcd", "", None, "abc", "ABCD"]))
    assert text.tolist() == [0, 1, 5] and len(set(feature.tolist())) == 1


def test_spans_do_not_change_the_features(monkeypatch):
    texts = pa.array(["some plain text " * 20, "", "é ABCDEF", None, "abcdefg" * 30])
    whole = features(texts)
    for span in (7, 50):
        monkeypatch.setattr(toxicity, "SPAN_BYTES", span)
        monkeypatch.setattr(toxicity, "HELD_PAIRS", 100)
        for a, b in zip(whole, features(texts)):
            assert a.tolist() == b.tolist()


def test_a_text_of_50_mb_takes_little_more_memory_than_itself():
    text = pa.array(["".join(map(str, np.random.default_rng(1).integers(0, 10**9, 5_600_000).tolist()))])
    model = Classifier(np.ones(FEATURES, np.float32), -1.0)
    tracemalloc.start()
    score = model.score(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.nbytes > 49_000_000 and score[0] == 1 / (1 + np.exp(-50)) and peak < 100_000_000
