"""Message versions with the time each was valid, derived from what was seen at each landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import payload as P

MESSAGE = ["channel_name", "message_id"]


def sightings(lines: DataFrame) -> DataFrame:
    """One row per message and landing time: its last line by (scrape_date, pos, payload).

    ``lines`` has channel_name, message_id, landed_at, scrape_date, pos and payload, and so has the output.
    """
    last = F.max(F.struct("scrape_date", "pos", "payload")).alias("last")
    return lines.groupBy(*MESSAGE, "landed_at").agg(last).select(*MESSAGE, "landed_at", "last.*")


def message_versions(seen: DataFrame) -> DataFrame:
    """A row per version of a message: a run of sightings with the same text, date and image flag.

    Each version ends where the next one starts; the current one has no end.
    Windows hold the sightings of one message, one per landing.
    """
    s = seen.withColumn("v", P.parse_payload(F.col("payload"))).select(*MESSAGE, F.col("landed_at").alias("valid_from"), F.struct(
        P.message_text(F.col("v")).alias("message_text"), P.message_date_or_null(F.col("v")).alias("message_date"),
        P.has_image(F.col("v")).alias("has_image")).alias("state"))
    in_time = Window.partitionBy(*MESSAGE).orderBy("valid_from")
    s = s.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return s.select(*MESSAGE, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")


def as_of(versions: DataFrame, time: Column) -> DataFrame:
    """The version of each message that was valid at ``time``."""
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
