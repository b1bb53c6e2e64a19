"""Posting volume over time: daily and Monday-starting weekly, optionally by topic.

Volumes are zero-filled over the calendar dimension and carry the change from
the previous period.  The ``lag`` window runs over one row per day or week of
the calendar, which is bounded by the date range, not by the message count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.functions.calendar import week_start
from chanlake.operators.mentions import mention_lines
from chanlake.plans.warehouse import Model, model
from chanlake.sources.tables import read_table


def _with_change(df: DataFrame, period: str) -> DataFrame:
    w = Window.orderBy(period)
    n = F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint")
    df = df.withColumn("n_messages", n)
    return df.select(period, "n_messages", (F.col("n_messages") - F.lag("n_messages").over(w)).alias("change"))


def _daily(m: Model, per_day: DataFrame) -> DataFrame:
    days = m.dim_dates.select("full_date")
    return _with_change(days.join(per_day, "full_date", "left"), "full_date")


def _weekly(m: Model, per_day: DataFrame) -> DataFrame:
    weeks = m.dim_dates.select(week_start(F.col("full_date")).alias("week_start")).distinct()
    per_week = (per_day.groupBy(week_start(F.col("full_date")).alias("week_start"))
                .agg(F.sum("n_messages").alias("n_messages")))
    return _with_change(weeks.join(per_week, "week_start", "left"), "week_start")


def _fact_per_day(m: Model) -> DataFrame:
    return (m.fact_named.groupBy(F.to_date("message_date").alias("full_date"))
            .agg(F.count(F.lit(1)).alias("n_messages")))


def _topic_per_day(spark: SparkSession, data_dir: str, m: Model, terms: list[str] | None) -> DataFrame:
    if terms is None:
        lex = read_table(spark, data_dir, "product_lexicon").select("term")
    else:
        lex = spark.createDataFrame([(t,) for t in terms], "term string")
    topic = lex.select("term", F.lit("topic").alias("product"))
    on_topic = mention_lines(m.fact_named, topic).select("message_id", "message_date").distinct()
    return (on_topic.groupBy(F.to_date("message_date").alias("full_date"))
            .agg(F.count(F.lit(1)).alias("n_messages")))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages posted per calendar day, empty days included, with the change from the day before."""
    m = model(spark, data_dir)
    return _daily(m, _fact_per_day(m))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per Monday-starting week touching the calendar, with the change from the week before."""
    m = model(spark, data_dir)
    return _weekly(m, _fact_per_day(m))


def daily_topic_volume(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Daily volume of messages mentioning any topic term (default: every lexicon term)."""
    m = model(spark, data_dir)
    return _daily(m, _topic_per_day(spark, data_dir, m, terms))


def weekly_topic_volume(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Weekly volume of messages mentioning any topic term (default: every lexicon term)."""
    m = model(spark, data_dir)
    return _weekly(m, _topic_per_day(spark, data_dir, m, terms))
