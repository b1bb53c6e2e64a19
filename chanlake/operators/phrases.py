"""Counts the phrases of text lines: which words stand together, and in how many messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.mentions import grams


def count_phrases(lines: DataFrame, max_words: int, stop: str) -> DataFrame:
    """Phrases of one to ``max_words`` consecutive words: phrase, n_messages, n_channels.

    ``lines`` has channel_name, message_id and the words ``tok``; ``stop`` is a
    pattern of words that no phrase may hold.  A phrase that only occurs within
    a longer one is left out: it has a longer phrase with as many messages.
    Frequent phrases are reduced to one row per channel before they meet.
    """
    # every stop word becomes a cut, so a phrase never runs across it
    cut = F.transform("tok", lambda w: F.when(w.rlike(stop), F.lit("\n")).otherwise(w))
    runs = lines.select("channel_name", "message_id", F.explode(F.split(F.array_join(cut, " "), "\n")).alias("run"))
    runs = runs.select("channel_name", "message_id", F.split(F.trim("run"), " ").alias("run")).where(F.col("run")[0] != "")
    found = runs.select("channel_name", "message_id", F.explode(grams(F.col("run"), range(1, max_words + 1))).alias("phrase")).distinct()
    by_channel = found.groupBy("phrase", "channel_name").agg(F.count(F.lit(1)).alias("n"))
    counts = by_channel.groupBy("phrase").agg(F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_channels"))
    return _without_parts(counts)


def _without_parts(counts: DataFrame) -> DataFrame:
    """Leave out each phrase that a longer one with the same n_messages contains.

    A phrase between the two has that number as well, so comparing each phrase
    with those one word longer finds every case.
    """
    shorter = F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+$", ""))
    parts = counts.where(F.col("phrase").contains(" ")).select(F.explode(shorter).alias("phrase"), "n_messages")
    longest = parts.groupBy("phrase").agg(F.max("n_messages").alias("within"))
    kept = counts.join(longest, "phrase", "left").where(F.col("within").isNull() | (F.col("within") < F.col("n_messages")))
    return kept.select("phrase", "n_messages", "n_channels")
