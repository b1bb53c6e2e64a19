"""Mends the photo links of the message fact from what any scrape has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions import payload as P
from chanlake.operators.incremental import merge_by_key
from chanlake.plans.refresh import build_fact_messages
from chanlake.session import fresh_dir
from chanlake.sources import images, store
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable


def photo_links(fact: DataFrame, channels: DataFrame, files: DataFrame) -> DataFrame:
    """Per photo message: message_id, old_path, new_path and status ('kept', 'repaired' or 'lost').

    A path that leads to a file with content stays.  Otherwise the message gets
    the photo that the latest scrape landed under its id and channel, whatever
    the case of the channel's name.  The payload tells the channel, because the
    fact may hold the id under another one.
    """
    usable = files.where(F.col("length") > 0)
    best = images.catalog(usable).groupBy(F.lower("channel_name").alias("channel"), "message_id").agg(
        F.max(F.struct("scrape_date", "image_path")).alias("best"))
    channel = F.coalesce(P.field(F.col("raw_message_json"), "$.channel_name"), F.col("channel_name"))
    photos = fact.where("has_image").join(channels, "channel_id", "left").select(
        "message_id", F.lower(channel).alias("channel"), F.col("image_path").alias("old_path"))
    there = usable.select(F.col("path").alias("old_path"), F.lit(True).alias("there"))
    links = photos.join(there, "old_path", "left").join(best, ["channel", "message_id"], "left")
    new_path = F.when(F.col("there"), F.col("old_path")).otherwise(F.col("best.image_path"))
    status = F.when(F.col("there"), "kept").when(F.col("best").isNotNull(), "repaired").otherwise("lost")
    return links.select("message_id", "old_path", new_path.alias("new_path"), status.alias("status"))


def repair_photo_links(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write usable photo paths into the fact of the warehouse at ``root`` and report every photo message.

    A warehouse without a fact is built first.  Only the days with a repaired
    message are rewritten.  ``lost_photos`` lists what to download again; those
    messages keep their old path.  A repeated run repairs nothing.
    """
    root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
    fact = VersionedTable(spark, f"{root}/fct_messages")
    if fact.version < 0:
        build_fact_messages(spark, data_dir, root)
        fact = VersionedTable(spark, fact.root)
    links = photo_links(fact.read(), store.read(spark, f"{root}/dim_channels"), read_table(spark, data_dir, "image_files"))
    links = store.written(spark, links, "photo-links")
    repaired = links.where("status = 'repaired'").select("message_id", "new_path")
    store.write(links.where("status = 'lost'").select("message_id", "old_path"), f"{root}/lost_photos")
    if not repaired.isEmpty():
        rows = fact.read().join(repaired, "message_id").withColumn("image_path", F.col("new_path")).drop("new_path")
        merge_by_key(fact, store.written(spark, rows, "repaired-messages"))
    return links
