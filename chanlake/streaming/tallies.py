"""Counts of accepted lake lines that stay right while lake batches arrive in parts.

A lake batch is rejected whole if any of its lines is bad, and that line may come
in a later arrival than the others.  So the counted lines of each lake batch are
remembered with its verdict; when the verdict turns, they are taken back.  Both
memories are kept in hash buckets, and an arrival rewrites only those it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.lake import BATCH_KEYS
from chanlake.sources.store import written
from chanlake.sources.versions import VersionedTable, hash_buckets
from chanlake.streaming.epochs import EpochTable

EXPECTED_ROWS = 32_000_000  # sets the number of buckets
_TYPES = {"day": "date", "channel_name": "string", "id": "bigint"}


class AcceptedMessages:
    """Lines and distinct messages per ``group``, where a message counts once for each value of ``keys``."""

    def __init__(self, spark: SparkSession, work: str, keys: list[str], group: str) -> None:
        self.spark, self.keys, self.group = spark, keys, group
        self.own = [k for k in keys if k not in BATCH_KEYS]
        own, every = (", ".join(f"{k} {_TYPES[k]}" for k in names) for names in (self.own, keys))
        self.batches = VersionedTable(spark, f"{work}/lake_batches", hash_buckets(", ".join(BATCH_KEYS), EXPECTED_ROWS))
        self.held = VersionedTable(spark, f"{work}/counted_keys", hash_buckets("channel_name, id", EXPECTED_ROWS))
        for table, schema in ((self.batches, f"scrape_date date, channel_name string, landed_at timestamp_ntz, {own}, n bigint, bad boolean"),
                              (self.held, f"{every}, n bigint")):
            if table.version < 0:
                table.put(spark.createDataFrame([], schema))
        self.changes, self.tally = EpochTable(spark, f"{work}/changes", keep=2), EpochTable(spark, f"{work}/tally")

    def add(self, lines: DataFrame, epoch: int) -> None:
        """Count arrival ``epoch``, parsed lines with all keys and ``bad``; lines with a NULL key count only for the verdict."""
        if self.batches.version <= epoch:
            self._judge(lines, epoch)
        if self.held.version <= epoch:
            self._count(epoch)

    def _judge(self, lines: DataFrame, epoch: int) -> None:
        """Store by how much the accepted lines of each key change, then the lake batches as they now stand."""
        countable = F.lit(True)
        for key in self.own:
            countable &= F.col(key).isNotNull()
        new = written(self.spark, lines.groupBy(*BATCH_KEYS, *self.own).agg(
            F.count_if(countable).alias("n"), F.max("bad").alias("bad")), "arrived-batches")
        touched = self.batches.parts_of(new)
        rows = self.batches.read(touched).withColumn("arrived", F.lit(False)).unionByName(new.withColumn("arrived", F.lit(True)))
        verdict = rows.groupBy(*BATCH_KEYS).agg(
            F.max("bad").alias("is_bad"), F.coalesce(F.max(F.when(~F.col("arrived"), F.col("bad"))), F.lit(False)).alias("was_bad"))
        judged = rows.join(verdict, BATCH_KEYS)
        after = F.when(F.col("is_bad"), 0).otherwise(F.col("n"))
        before = F.when(F.col("arrived") | F.col("was_bad"), 0).otherwise(F.col("n"))
        self.changes.write(judged.groupBy(*self.keys).agg(F.sum(after - before).alias("n")).where("n != 0"), epoch)
        # Of a rejected batch only the verdict is kept, in one row.
        left = judged.select(*BATCH_KEYS, *[F.when(~F.col("is_bad"), F.col(k)).alias(k) for k in self.own], after.alias("n"), "is_bad")
        self.batches.put(left.groupBy(*BATCH_KEYS, *self.own).agg(F.sum("n").alias("n"), F.max("is_bad").alias("bad")), touched, epoch + 1)

    def _count(self, epoch: int) -> None:
        """Store by how much the totals of each group change, then the lines of each key as they now stand."""
        changes = self.changes.read(epoch)
        touched = self.held.parts_of(changes)
        rows = self.held.read(touched).withColumn("change", F.lit(0)).unionByName(
            changes.select(*self.keys, F.lit(0).alias("n"), F.col("n").alias("change")))
        sums = rows.groupBy(*self.keys).agg(F.sum("n").alias("before"), F.sum("change").alias("change"))
        sums = sums.withColumn("n", F.col("before") + F.col("change"))
        messages = (F.col("n") > 0).cast("long") - (F.col("before") > 0).cast("long")
        self.tally.write(sums.groupBy(self.group).agg(F.sum(messages).alias("n_messages"), F.sum("change").alias("n_lines")), epoch)
        self.held.put(sums.where("n > 0").select(*self.keys, "n"), touched, epoch + 1)

    def totals(self) -> DataFrame:
        """``group``, n_messages and n_lines over all arrivals, without groups that have no accepted line."""
        tally = self.tally.read_all(f"{self.group} {_TYPES[self.group]}, n_messages bigint, n_lines bigint")
        return tally.groupBy(self.group).agg(F.sum("n_messages").alias("n_messages"), F.sum("n_lines").alias("n_lines")).where("n_lines > 0")
