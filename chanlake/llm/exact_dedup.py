"""Exact deduplication that shuffles only rows whose text may occur again.

Texts are equal when they are identical after every run of white space is
replaced by one space.  The first pass hashes each normalised text and fills a
Bloom filter that remembers bits set more than once
(:mod:`chanlake.llm.bloom`).  The second pass tests each hash: a row whose
bits were not all set twice has no equal and passes straight through.  Only
the rest is grouped, by its full SHA-256, so a false positive of the filter
costs a little shuffling and never a wrong group.

The filter has a fixed largest size.  A corpus that needs more is cut into
slices of the hash space, each with a filter of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import bloom
from chanlake.session import fresh_dir
from chanlake.sources.tables import read_table

BITS_PER_ROW = 16
MOST_FILTER_BITS = 1 << 30


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_equal_texts(docs: DataFrame, most_filter_bits: int = MOST_FILTER_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), saying which of its equals stays.

    Output: doc_id, keep_id (smallest doc_id among equal texts), group_size
    (rows with an equal text), kept and text_sha256.  A NULL doc_id sorts
    after every other; rows that repeat the smallest doc_id are all marked as
    kept.  Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "text-digests")
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    digests = docs.select("doc_id", digest.alias("digest")).withColumn("hash", F.xxhash64("digest"))
    digests.write.parquet(path)
    rows = spark.read.parquet(path).count()
    slices = -(-rows * BITS_PER_ROW // most_filter_bits) or 1
    if slices > 1:
        sliced = fresh_dir(spark, "text-digest-slices")
        (spark.read.parquet(path).withColumn("slice", F.pmod(F.xxhash64("hash"), F.lit(slices)).cast("int"))
         .write.partitionBy("slice").parquet(sliced))
        path = sliced
    bits = bloom.bits_for(-(-rows // slices), BITS_PER_ROW, most_filter_bits)
    out = None
    for number in range(slices):
        part = spark.read.parquet(path)
        part = part.where(F.col("slice") == number).drop("slice") if slices > 1 else part
        _, twice = bloom.build(part.select("hash"), bits)
        grouped = _group(bloom.mark(part, "hash", twice, "maybe_repeated"))
        out = grouped if out is None else out.unionByName(grouped)
    return out


def _group(marked: DataFrame) -> DataFrame:
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    repeated = marked.where("maybe_repeated").select("doc_id", "digest")
    groups = repeated.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    single = marked.where(~F.col("maybe_repeated")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return repeated.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size").unionByName(single).select(
        "doc_id", "keep_id", "group_size", same, F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return group_equal_texts(read_table(spark, data_dir, "documents"))
