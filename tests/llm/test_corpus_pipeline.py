"""Each stage removes what it is for and keeps the rest."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, data_root):
    data = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    out = corpus_pipeline.run(spark, data)
    assert out.columns == [*docs.columns, "shard"]
    ids = [r["doc_id"] for r in out.collect()]
    assert len(ids) == len(set(ids)) and 0.4 * docs.count() < len(ids) < docs.count()


def test_stages_take_an_empty_table(spark, data_root):
    data = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0
