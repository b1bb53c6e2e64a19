"""The star schema: channel and calendar dimensions and the message fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import calendar as C

FACT_COLUMNS = ["message_id", "channel_id", "date_key", "message_text", "has_image", "image_path",
                "message_length", "message_date", "raw_message_json"]
DIM_DATES_COLUMNS = ["date_key", "full_date", "year", "month", "month_name", "day_of_month", "day_of_week",
                     "day_name", "day_of_year", "week_of_year", "quarter"]


def channel_key(name):
    """Channel dimension key: lower-case hex MD5 of the name's UTF-8 bytes, no trimming."""
    return F.md5(F.encode(name, "UTF-8"))


def build_dim_channels(staging: DataFrame) -> DataFrame:
    """One row per distinct staged channel name (exact), with its MD5 key; NULL stays one row."""
    names = staging.select("channel_name").distinct()
    return names.select(channel_key(F.col("channel_name")).alias("channel_id"), "channel_name")


def date_spine(staging: DataFrame) -> DataFrame:
    """Every day from the oldest to the newest staged message date, both included."""
    bounds = staging.agg(F.min("message_date").alias("lo"), F.max("message_date").alias("hi"))
    days = F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(days).alias("full_date"))


def calendar_columns(days: DataFrame) -> DataFrame:
    """The eleven calendar columns for a frame with ``full_date``."""
    d = F.col("full_date")
    return days.select(
        C.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        C.month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        C.day_of_week(d).alias("day_of_week"),
        C.day_name(d).alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
    )


def build_dim_dates(staging: DataFrame) -> DataFrame:
    """The calendar dimension over the staged date range; empty when no message has a date."""
    return calendar_columns(date_spine(staging))


def build_fact(staging: DataFrame) -> DataFrame:
    """The message fact, with ``channel_name`` kept as a trailing helper column.

    The fact looks up ``channel_id`` and ``date_key`` in dimensions built from
    this same staging.  Every non-NULL staged channel is in the channel
    dimension and every non-NULL date lies inside the calendar, so the two inner
    joins keep exactly the rows with both values and their keys equal the
    dimension formulas.  Computing the keys in place gives the same rows with no
    join, no broadcast and no shuffle.
    """
    s = staging.where(F.col("channel_name").isNotNull() & F.col("message_date").isNotNull())
    return s.select(
        "message_id",
        channel_key(F.col("channel_name")).alias("channel_id"),
        C.date_key(F.to_date("message_date")).alias("date_key"),
        "message_text",
        "has_image",
        "image_path",
        F.char_length("message_text").cast("int").alias("message_length"),
        "message_date",
        "raw_message_json",
        "channel_name",
    )


def fact_columns(fact: DataFrame) -> DataFrame:
    """The nine published fact columns, in order."""
    return fact.select(*FACT_COLUMNS)
