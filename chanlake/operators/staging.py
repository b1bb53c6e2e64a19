"""The staging model: raw messages typed into columns, content-less rows dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions import payload as P

STAGING_COLUMNS = ["message_id", "channel_name", "message_date", "message_text", "image_path", "has_image",
                   "raw_message_json", "scraped_at"]


def typed_messages(raw: DataFrame, message_id: Column | None = None) -> DataFrame:
    """Every raw row typed into the staging columns, before the content filter.

    The id is the payload's own, unless ``message_id`` gives another.
    """
    v = F.col("message")
    return raw.select(
        (P.message_id(v) if message_id is None else message_id).alias("message_id"),
        F.col("channel_name"),
        P.message_date(v).alias("message_date"),
        P.message_text(v).alias("message_text"),
        P.field(v, "$.image_path").alias("image_path"),
        P.has_image(v).alias("has_image"),
        v.alias("raw_message_json"),
        F.col("scraped_at"),
    )


def build_staging(raw: DataFrame, message_id: Column | None = None) -> DataFrame:
    """Staging: rows that have text (possibly '') or an image; text is not trimmed."""
    typed = typed_messages(raw, message_id)
    return typed.where(F.col("message_text").isNotNull() | F.col("has_image"))


def publish_view(df: DataFrame, name: str = "stg_telegram_messages") -> DataFrame:
    """Publish a model as a named temporary view that later models read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
