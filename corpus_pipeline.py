"""Turns a document table into training shards, stage by stage.

Each stage takes the documents that the stage before it kept and returns those
that it keeps itself; the last one adds the shard of each document.  Stages are
written as Parquet and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import decontamination, mixing, sharding, similarity_join, toxicity
from chanlake.sources.store import written
from chanlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    classifier = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_texts(docs, classifier, "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.REJECT_SCORE).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of similar ones."""
    groups = similarity_join.similar_documents(docs)
    left_out = written(spark, groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "near-duplicates")
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A draw of documents in which large sources, languages and topics weigh less than their size."""
    counted = written(spark, mixing.described(docs).select("doc_id", "source", "lang", "topic", "n_tokens"), "token-counts")
    left_out = written(spark, mixing.corpus_mix(counted).where(~F.col("kept")).select("doc_id"), "left-out")
    return docs.join(left_out.distinct(), "doc_id", "left_anti").select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
