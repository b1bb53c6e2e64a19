"""Streaming loads and live tallies over the lake.

``stream_lake_to_raw`` upserts each arrival batch of lake lines into the raw
table and also appends the touched raw rows to a change feed, which
downstream streams (fact refresh, product mentions) read as their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions import payload as P
from chanlake.operators import upsert
from chanlake.plans.loads import load_new_lines
from chanlake.plans.warehouse import existing_raw
from chanlake.session import fresh_dir, prepare
from chanlake.sources import lake
from chanlake.sources.store import written
from chanlake.sources.versions import VersionedTable, hash_buckets
from chanlake.streaming.epochs import EpochTable, file_stream, run_available
from chanlake.streaming.tallies import AcceptedMessages

LAKE_SCHEMA = ("scrape_date date, channel_name string, landed_at timestamp_ntz, pos int, payload string")
CHANGE_SCHEMA = f"{upsert.RAW_SCHEMA}, seq long"


def lake_source(data_dir: str) -> str:
    """Where the lake lines arrive: the ``lake_messages`` table of ``data_dir``."""
    return f"{data_dir.rstrip('/')}/lake_messages.parquet"


class RawStream:
    """Folders of one streaming raw load: the raw table, its change log and the checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str, work: str):
        self.work = work.rstrip("/")
        self.raw = VersionedTable(spark, f"{self.work}/raw")
        if self.raw.version < 0:
            initial = existing_raw(spark, data_dir)
            self.raw = VersionedTable(spark, f"{self.work}/raw", hash_buckets("id", initial.count()))
            self.raw.put(initial)
        self.changes = EpochTable(spark, f"{self.work}/raw_changes")
        self.checkpoint = f"{self.work}/checkpoints/lake_to_raw"


def stream_lake_to_raw_into(spark: SparkSession, data_dir: str, work: str, source: str | None = None,
                            max_files: int | None = None) -> RawStream:
    """Run (or resume) the streaming raw load into ``work`` until the source is drained.

    Arrival n publishes version n + 1 of the raw table, so a repeated arrival
    finds its work done.  The rows it touched go to the change log, numbered n.
    """
    prepare(spark)
    rs = RawStream(spark, data_dir, work)

    def handle(batch: DataFrame, epoch: int) -> None:
        accepted = written(spark, lake.accepted_lines(batch).drop("v"), "arrival")
        if rs.raw.version <= epoch:
            load_new_lines(rs.raw, accepted, F.localtimestamp(), epoch + 1)
        current = rs.raw.read(rs.raw.parts_of(accepted))
        changed = current.join(accepted.select("id").distinct(), "id", "left_semi")
        rs.changes.write(changed.withColumn("seq", F.lit(epoch).cast("long")), epoch)

    stream = file_stream(spark, source or lake_source(data_dir), LAKE_SCHEMA, max_files)
    run_available(stream, handle, rs.checkpoint)
    return rs


def stream_lake_to_raw(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load lake lines into the raw table as they arrive; a restart resumes from the checkpoint."""
    work = work or fresh_dir(spark, "stream_lake_to_raw")
    rs = stream_lake_to_raw_into(spark, data_dir, work)
    return rs.raw.read().select("id", "channel_name", "message", "scraped_at")


def stream_daily_volume(spark: SparkSession, data_dir: str, work: str | None = None,
                        source: str | None = None, max_files: int | None = None) -> DataFrame:
    """A live count of distinct messages and lines per posting day as lake lines arrive."""
    prepare(spark)
    work = (work or fresh_dir(spark, "stream_daily_volume")).rstrip("/")
    counts = AcceptedMessages(spark, work, ["day", "channel_name", "id"], "day")

    def handle(batch: DataFrame, epoch: int) -> None:
        counts.add(lake.parse_lines(batch).withColumn("day", F.to_date(P.message_date_or_null(F.col("v")))), epoch)

    run_available(file_stream(spark, source or lake_source(data_dir), LAKE_SCHEMA, max_files), handle,
                  f"{work}/checkpoint")
    return counts.totals()


def stream_channel_activity(spark: SparkSession, data_dir: str, work: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """A live per-channel tally of landed lines, distinct accepted messages and the last landing."""
    prepare(spark)
    work = (work or fresh_dir(spark, "stream_channel_activity")).rstrip("/")
    counts = AcceptedMessages(spark, work, ["channel_name", "id"], "channel_name")
    lines = EpochTable(spark, f"{work}/lines")

    def handle(batch: DataFrame, epoch: int) -> None:
        counts.add(lake.parse_lines(batch), epoch)
        lines.write(batch.groupBy("channel_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                                      F.max("landed_at").alias("last_landed_at")), epoch)

    run_available(file_stream(spark, source or lake_source(data_dir), LAKE_SCHEMA, max_files), handle,
                  f"{work}/checkpoint")
    n = lines.read_all("channel_name string, n_lines bigint, last_landed_at timestamp_ntz").groupBy(
        "channel_name").agg(F.sum("n_lines").alias("n_lines"), F.max("last_landed_at").alias("last_landed_at"))
    return n.join(counts.totals().drop("n_lines"), "channel_name", "left").select(
        "channel_name", "n_lines", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"), "last_landed_at")
