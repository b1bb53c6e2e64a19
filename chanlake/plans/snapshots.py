"""The version table of messages: how each one read at any past scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import snapshots as S
from chanlake.session import fresh_dir
from chanlake.sources import lake, store
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable, hash_buckets

# Ids that share a bucket.  A scrape of recent messages then touches few buckets, and no channel fills one.
NEAR_IDS = 10_000
VERSION_COLUMNS = ["channel_name", "message_id", "valid_from", "valid_to", "message_text", "message_date", "has_image"]


def take_in(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Take lake lines of whole scrapes into the version table below ``root`` and return all versions.

    The sightings behind the versions are kept too, so a late scrape can split
    a version or move its start.  Scrapes may come in any order, and again.  Only
    the buckets of the messages on the lines are rewritten.  A run that failed
    half-way is made good by repeating it.
    """
    seen_new = store.written(spark, S.sightings(lake.accepted_lines(lines).withColumnRenamed("id", "message_id")), "sightings")
    layout = hash_buckets(f"channel_name, message_id div {NEAR_IDS}", seen_new.count())
    seen = VersionedTable(spark, f"{root}/sightings", layout)
    versions = VersionedTable(spark, f"{root}/versions_of_messages", seen.layout)
    touched = seen.parts_of(seen_new)
    known = seen.read(touched).unionByName(seen_new) if seen.version >= 0 else seen_new
    seen.put(S.sightings(known), touched)
    versions.put(S.message_versions(seen.read(touched)), touched)
    return versions.read().select(*VERSION_COLUMNS)


def snapshot_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every landed message with the time it was valid, in the table below ``root``."""
    return take_in(spark, read_table(spark, data_dir, "lake_messages"), root or fresh_dir(spark, "snapshots"))
