"""Ranked search of messages for many phrases at once, by BM25 relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.text import tokens
from chanlake.sources.store import written

# Usual BM25 settings: how soon repeated words stop counting, and how much long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def best_matches(messages: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant of ``messages`` (message_id, message_text) for each of ``phrases`` (phrase).

    A message matches when it holds any word of the phrase.  Only words that
    some phrase asks for leave the scan.  Scores are ranked rounded to six
    decimals, ties by the smaller message_id.  Phrases and messages without
    words take no part.  Output: phrase, rank, message_id, score.
    """
    spark = messages.sparkSession
    texts = written(spark, messages.select("message_id", tokens(F.col("message_text")).alias("words"))
                    .where(F.size("words") > 0), "search-words")
    total = texts.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    asked = phrases.distinct().select("phrase", F.explode(F.array_distinct(tokens(F.col("phrase")))).alias("word"))
    found = (texts.select("message_id", F.size("words").alias("length"), F.explode("words").alias("word"))
             .join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("word", "message_id", "length").agg(F.count(F.lit(1)).alias("uses")))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log1p((total["n"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total["mean"])
    weight = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * length)
    scores = (found.join(asked.join(holders, "word"), "word").groupBy("phrase", "message_id")
              .agg(F.sum(weight).alias("score")))
    best = Window.partitionBy("phrase").orderBy(F.desc(F.round("score", 6)), "message_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("phrase", "rank", "message_id", "score"))
