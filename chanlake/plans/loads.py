"""Lake-to-raw load jobs: line layout, array files, keyed by id or by channel.

Each job creates the raw table if absent, merges the accepted input into it
with one keyed aggregation, writes the merged table and returns the read-back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import upsert
from chanlake.plans.warehouse import existing_raw
from chanlake.session import fresh_dir
from chanlake.sources import lake, store
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable, hash_buckets

RAW_COLUMNS = ["id", "channel_name", "message", "scraped_at"]
RAW_BY_CHANNEL_COLUMNS = ["channel_name", "id", "message", "scraped_at"]


def _starting_raw(spark: SparkSession, data_dir: str, raw_dir: str) -> tuple[VersionedTable, DataFrame]:
    """The raw table at ``raw_dir`` with the rows that earlier loads left there, or those of ``raw_messages`` if it is new."""
    table = VersionedTable(spark, raw_dir)
    if table.version >= 0:
        return table, table.read()
    rows = existing_raw(spark, data_dir)
    return VersionedTable(spark, raw_dir, hash_buckets("id", rows.count())), rows


def load_new_lines(table: VersionedTable, accepted: DataFrame, load_time: Column | None = None, version: int | None = None) -> None:
    """Upsert accepted lines, which are few beside the table, by rewriting only the buckets of their ids."""
    touched = table.parts_of(accepted)
    table.put(upsert.upsert_by_id(table.read(touched), accepted, load_time), touched, version)


def load_lake_to_raw(spark: SparkSession, data_dir: str, load_time: Column | None = None,
                     raw_dir: str | None = None, audit_dir: str | None = None) -> DataFrame:
    """Upsert every accepted lake line into the raw table keyed by message id.

    Batches holding a bad line are rejected whole; the per-batch status is
    written to ``audit_dir`` as :func:`chanlake.sources.lake.load_audit` reports it.
    """
    raw_dir = raw_dir or fresh_dir(spark, "raw_messages")
    audit_dir = audit_dir or fresh_dir(spark, "load_audit")
    table, raw = _starting_raw(spark, data_dir, raw_dir)
    lines = read_table(spark, data_dir, "lake_messages")
    store.write(lake.load_audit(lines), audit_dir)
    merged = upsert.upsert_by_id(raw, lake.accepted_lines(lines), load_time)
    table.put(merged)
    return table.read().select(*RAW_COLUMNS)


def load_lake_to_raw_by_channel(spark: SparkSession, data_dir: str, load_time: Column | None = None,
                                raw_dir: str | None = None) -> DataFrame:
    """The same load keyed by ``(channel_name, id)``, so colliding ids all survive."""
    raw_dir = raw_dir or fresh_dir(spark, "raw_messages_by_channel")
    table, raw = _starting_raw(spark, data_dir, raw_dir)
    lines = read_table(spark, data_dir, "lake_messages")
    merged = upsert.upsert_by_channel(raw, lake.accepted_lines(lines), load_time)
    table.put(merged)
    return table.read().select(*RAW_BY_CHANNEL_COLUMNS)


def raw_by_channel(spark: SparkSession, data_dir: str, load_time: Column | None = None) -> DataFrame:
    """Lazy raw table keyed by ``(channel_name, id)`` after loading the lake."""
    raw = existing_raw(spark, data_dir)
    lines = read_table(spark, data_dir, "lake_messages")
    return upsert.upsert_by_channel(raw, lake.accepted_lines(lines), load_time)


def load_lake_files_to_raw(spark: SparkSession, data_dir: str, load_time: Column | None = None,
                           raw_dir: str | None = None) -> DataFrame:
    """Upsert messages from array-layout lake files, each file all or nothing.

    Only files exactly one folder below the messages root and ending in
    lower-case '.json' are read; files are applied in path order.
    """
    raw_dir = raw_dir or fresh_dir(spark, "raw_messages_from_files")
    table, raw = _starting_raw(spark, data_dir, raw_dir)
    rows = lake.explode_array_files(read_table(spark, data_dir, "lake_files"))
    accepted = rows.where(~F.col("file_bad"))
    merged = upsert.upsert_files_by_id(raw, accepted, load_time)
    table.put(merged)
    return table.read().select(*RAW_COLUMNS)
