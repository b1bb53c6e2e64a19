"""Shards of bounded size by extendible hashing, with DataFrame operations only.

Every row has a 64-bit hash.  The directory starts as one bucket of all rows;
a bucket over the byte limit splits on the next bit of the hash, and only such
buckets do.  Bucket sizes come from one small histogram of hash prefixes, and
only prefixes that are still too large are counted again with more bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import fresh_dir
from chanlake.sources.tables import read_table

SHARD_BYTES = 64 << 20
STEP_BITS = 6


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned(F.col("_hash"), 64 - bits) if bits else F.lit(0).cast("long")


def _buckets(leaves: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """The buckets that stop splitting between ``start`` and ``depth`` bits, and the leaves that must go on.

    Output: leaf (its ``depth``-bit prefix), bits and bucket of the bucket that
    holds it, with bits NULL where even the leaf is over the limit.
    """
    levels = F.explode(F.sequence(F.lit(start), F.lit(depth)))
    at = leaves.withColumn("bits", levels).withColumn("bucket", F.expr(f"shiftrightunsigned(leaf, {depth} - bits)"))
    fits = (at.groupBy("bits", "bucket").agg(F.sum("bytes").alias("total"), F.sum("n").alias("rows"))
            .where((F.col("total") <= limit) | (F.col("rows") == 1)).select("bits", "bucket"))
    first = at.join(fits, ["bits", "bucket"]).groupBy("leaf").agg(F.min("bits").alias("bits"))
    return leaves.select("leaf").join(first, "leaf", "left").withColumn(
        "bucket", F.expr(f"shiftrightunsigned(leaf, {depth} - bits)"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, keys: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` with a column ``shard``: the hash bits that all rows of the shard have in common, as text.

    The UTF-8 texts of a shard hold at most ``limit`` bytes in all; a text that
    is larger by itself has a shard of its own.  NULL texts count as empty.
    Rows that repeat both doc_id and text are told apart by their position
    when they exceed the limit together.  An earlier column ``shard`` is
    replaced.  A table that fits one shard has the single shard ``all``.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard")
    sized = docs.withColumns({"_hash": F.xxhash64(*keys),
                              "_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})
    narrow = sized.select("_hash", "_bytes")
    total = narrow.agg(F.sum("_bytes")).first()[0] or 0
    depth, start = min(60, (total // max(limit, 1)).bit_length() + 2), 0
    out, rest = sized.withColumn("shard", F.lit(None).cast("string")), narrow
    while True:
        leaves = rest.groupBy(_prefix(depth).alias("leaf")).agg(F.sum("_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
        path = fresh_dir(spark, "shard-directory")
        _buckets(leaves, start, depth, limit).write.parquet(path)
        directory = spark.read.parquet(path)
        name = F.when(F.col("bits") == 0, "all").otherwise(F.expr("lpad(bin(bucket), bits, '0')"))
        found = directory.where("bits IS NOT NULL").select(F.col("leaf").alias("_leaf"), name.alias("_shard"))
        out = (out.withColumn("_leaf", F.when(F.col("shard").isNull(), _prefix(depth))).join(found, "_leaf", "left")
               .withColumn("shard", F.coalesce("shard", "_shard")).drop("_leaf", "_shard"))
        over = directory.where("bits IS NULL").select(F.col("leaf").alias("_leaf"))
        if over.limit(1).count() == 0:
            return out.drop("_hash", "_bytes")
        if depth == 64:
            path = fresh_dir(spark, "shard-rows")
            docs.withColumn("_position", F.monotonically_increasing_id()).write.parquet(path)
            return assign_shards(spark.read.parquet(path), limit, (*keys, "_position")).drop("_position")
        rest = rest.withColumn("_leaf", _prefix(depth)).join(over, "_leaf", "left_semi").drop("_leaf")
        start, depth = depth, min(64, depth + STEP_BITS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and size of every document of the ``documents`` table."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"))
