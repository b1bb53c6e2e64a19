"""Channel reports over the message fact.

Every report aggregates the fact by channel (plus day or hour), so the only
shuffle is a partially aggregated one on the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.functions import payload as P
from chanlake.functions.calendar import day_of_week
from chanlake.functions.text import normal_form
from chanlake.operators.near_duplicates import near_duplicate_groups, repost_pairs
from chanlake.operators.sequences import longest_gaps
from chanlake.plans.warehouse import fact_with_channel, loaded_raw
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

def _has_text():
    """Non-NULL, non-empty message text."""
    return F.col("message_text").isNotNull() & (F.col("message_text") != "")


def visual_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by visual content: messages, images, image share and a tie-sharing rank.

    The ranking window runs over one aggregated row per channel, so it is small
    however many messages there are.
    """
    f = fact_with_channel(spark, data_dir)
    per = f.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("has_image").alias("n_images"),
    )
    return per.select(
        "channel_name", "n_messages", "n_images",
        (F.col("n_images") / F.col("n_messages")).alias("image_share"),
        F.rank().over(Window.orderBy(F.desc("n_images"))).cast("int").alias("rank"),
    )


def channel_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per channel: volume, text and image counts, active period, text length."""
    f = fact_with_channel(spark, data_dir)
    return f.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(_has_text()).alias("n_text"),
        F.count_if("has_image").alias("n_images"),
        F.count("image_path").alias("n_image_files"),
        F.min("message_date").alias("first_date"),
        F.max("message_date").alias("last_date"),
        F.count_distinct(F.to_date("message_date")).alias("active_days"),
        F.avg("message_length").alias("avg_length"),
    )


def channel_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per channel per day, with image and text counts."""
    f = fact_with_channel(spark, data_dir)
    return f.groupBy("channel_name", F.to_date("message_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("has_image").alias("n_images"),
        F.count_if(_has_text()).alias("n_text"),
    )


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and forwards per channel, with its most viewed message (ties to the smallest id)."""
    f = fact_with_channel(spark, data_dir)
    v = F.col("raw_message_json")
    f = f.select("channel_name", "message_id",
                 P.integer_field(v, "$.views").alias("views"),
                 P.integer_field(v, "$.forwards").alias("forwards"))
    top_order = F.when(F.col("views").isNotNull(), F.struct(F.col("views"), (-F.col("message_id")).alias("n")))
    return f.groupBy("channel_name").agg(
        F.sum("views").alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.sum("forwards").alias("total_forwards"),
        F.max_by(F.when(F.col("views").isNotNull(), F.col("message_id")), top_order).alias("top_message_id"),
    )


def channel_posting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest silence of each channel between two consecutive messages."""
    f = fact_with_channel(spark, data_dir)
    return longest_gaps(f, "channel_name", "message_date", "message_id")


def hourly_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per channel by day of week (0 = Sunday) and hour, times as recorded."""
    f = fact_with_channel(spark, data_dir)
    return f.groupBy(
        "channel_name",
        day_of_week(F.col("message_date")).alias("day_of_week"),
        F.hour("message_date").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_messages"))


# Ethiopic blocks (U+1200-U+139F, U+2D80-U+2DDF) and Latin letters.
_ETHIOPIC = r"[\u1200-\u139F\u2D80-\u2DDF]"
_LATIN = r"[A-Za-z]|[\p{IsLatin}&&\p{L}]"


def script_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many texts per channel use Ethiopic script, Latin script, both or neither."""
    f = fact_with_channel(spark, data_dir).where(F.col("message_text").isNotNull())
    eth = F.col("message_text").rlike(_ETHIOPIC)
    lat = F.col("message_text").rlike(_LATIN)
    f = f.select("channel_name", eth.alias("eth"), lat.alias("lat"))
    return f.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("n_text"),
        F.count_if("eth").alias("n_ethiopic"),
        F.count_if("lat").alias("n_latin"),
        F.count_if(F.col("eth") & F.col("lat")).alias("n_both"),
        F.count_if(~F.col("eth") & ~F.col("lat")).alias("n_neither"),
    )


def cross_channel_repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted identically (up to case and spacing) in two or more channels."""
    f = fact_with_channel(spark, data_dir)
    f = f.select("channel_name", "message_id", "message_date",
                 normal_form(F.col("message_text")).alias("text_norm")).where(F.col("text_norm") != "")
    per = f.groupBy("text_norm").agg(
        F.count_distinct("channel_name").alias("n_channels"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min_by("channel_name", F.struct("message_date", "message_id")).alias("first_channel"),
    )
    return per.where(F.col("n_channels") >= 2)


def near_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose texts are nearly the same, grouped, to spot one offer reposted across channels."""
    f = fact_with_channel(spark, data_dir)
    return near_duplicate_groups(f.select("channel_name", "message_id", "message_date", "message_text"))


def offer_reposts_by_channel_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered channel pair, how many near-duplicate offers the second reposted after the first."""
    return repost_pairs(near_duplicate_messages(spark, data_dir))


def media_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages per channel and media kind ('none' without media), with text counts."""
    raw = loaded_raw(spark, data_dir)
    v = F.col("message")
    media_t = P.json_type(v, "$.media")
    kind = F.when(media_t.isNull() | (media_t == "VOID"), F.lit("none")).otherwise(P.media_tag(v))
    r = raw.select("channel_name", kind.alias("media_type"),
                   (P.json_type(v, "$.message") == "STRING").alias("has_text"))
    return r.groupBy("channel_name", "media_type").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.coalesce(F.col("has_text"), F.lit(False))).alias("n_with_text"),
    )


def missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo messages whose image never landed usably: no path, file missing or empty file."""
    f = fact_with_channel(spark, data_dir).where(F.col("has_image"))
    files = read_table(spark, data_dir, "image_files").select(F.col("path"), F.col("length"))
    j = f.select("message_id", "channel_name", "image_path").join(
        files, F.col("image_path") == F.col("path"), "left")
    reason = (F.when(F.col("image_path").isNull(), F.lit("no_path"))
              .when(F.col("path").isNull(), F.lit("file_missing"))
              .when(F.col("length") == 0, F.lit("empty_file")))
    return j.select("message_id", "channel_name", "image_path", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every fact message to the root of its reply chain within its channel."""
    from chanlake.operators.threads import resolve_roots

    f = fact_with_channel(spark, data_dir).select(
        "channel_id", "message_id",
        P.integer_field(F.col("raw_message_json"), "$.reply_to.reply_to_msg_id").alias("reply_to"))
    f = written(spark, f, "replies")  # read many times below
    nodes = f.select(F.col("channel_id").alias("g"), F.col("message_id").alias("parent"))
    child = f.select(F.col("channel_id").alias("g"), F.col("message_id").alias("node"),
                     F.col("reply_to").alias("parent"))
    edges = child.join(nodes, ["g", "parent"], "left_semi").unionByName(
        child.join(nodes, ["g", "parent"], "left_anti").withColumn("parent", F.lit(None).cast("bigint")))
    r = resolve_roots(edges)
    return r.select(F.col("g").alias("channel_id"), F.col("node").alias("message_id"),
                    F.col("root").alias("root_id"), "depth")
