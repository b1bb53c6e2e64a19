"""Tells which lake lines later loads still need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.operators.joins import small_side
from chanlake.sources import lake, store

LINE = ["scrape_date", "channel_name", "landed_at", "pos", "payload"]
# What tells a line from all others; ``text`` is the payload where lines share a position, else empty.
SPOT = ["scrape_date", "channel_name", "landed_at", "pos", "text"]


def needed_lines(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """``lines`` without those that only repeat what an earlier one landed, and the scrape dates that lose any.

    A line of an accepted batch stays if it is the first of its channel and id,
    if its payload differs as a JSON value from the one before, or if a load
    applies it last of all lines with its id.  Of exact copies one stays.
    Batches that a load rejects stay whole.  A load, and a report of edits,
    give the same on the result as on all lines.

    Lines are compared without their payloads, by position and a hash of the
    JSON value.
    """
    spark, parsed = lines.sparkSession, lake.parse_lines(lines)
    batches = parsed.groupBy(*lake.BATCH_KEYS).agg(
        F.max("bad").alias("rejected"), (F.count(F.lit(1)) > F.count_distinct("pos")).alias("shared"))
    batches = store.written(spark, batches.where("rejected OR shared"), "special-batches")

    def with_text(some: DataFrame) -> DataFrame:
        return some.join(batches, lake.BATCH_KEYS, "left").withColumn("text", F.when(F.col("shared"), F.col("payload")).otherwise(""))

    accepted = with_text(parsed).where("rejected IS NOT TRUE").select(*SPOT, "id", F.unhex(F.sha2(F.to_json("v"), 256)).alias("value"))
    # both windows read the same shuffle by id
    last = F.rank().over(Window.partitionBy("id").orderBy(*[F.desc(c) for c in SPOT])) == 1
    message = Window.partitionBy("id", "channel_name").orderBy("scrape_date", "landed_at", "pos", "text")
    a = accepted.withColumn("last", last).withColumn("spot", F.struct("scrape_date", "landed_at", "pos", "text"))
    a = a.select(*SPOT, (F.col("last") | ~F.col("value").eqNullSafe(F.lag("value").over(message))).alias("stays"),
                 F.lag("spot").over(message).eqNullSafe(F.col("spot")).alias("copy"),
                 F.lead("spot").over(message).eqNullSafe(F.col("spot")).alias("copied"))
    # One row for all copies of a line.  Copied lines share a position, so the one that stays can be put back from its text.
    repeats = store.written(spark, a.where("NOT copy AND (copied OR NOT stays)").select(*SPOT, "stays"), "repeats")
    # 64 positions of a batch share one row, so that the repeats of many million lines can be sent to all lines.
    block, bit = F.expr("shiftright(pos, 6)").alias("block"), F.expr("shiftleft(1L, pos & 63)")
    marks = repeats.groupBy(*lake.BATCH_KEYS, block, "text").agg(F.bit_or(bit).alias("bits"))
    marked = with_text(lines).select(*LINE, "text", block).join(small_side(marks), [*lake.BATCH_KEYS, "block", "text"], "left")
    needed = marked.where(F.coalesce(F.col("bits").bitwiseAND(bit), F.lit(0)) == 0).select(*LINE).unionByName(
        repeats.where("stays").withColumnRenamed("text", "payload").select(*LINE))
    return needed, [str(r[0]) for r in repeats.select("scrape_date").distinct().collect()]
