"""Consecutive-row operators that stay parallel when one channel is huge.

A plain window partitioned by channel would sort a whole channel in one task.
Here rows are first cut into (group, time bucket) pieces; gaps inside a piece
come from a small window per piece, and the gap between two pieces comes from
one row per piece (its first and last row), so no task ever holds a channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.calendar import micros_between


def longest_gaps(rows: DataFrame, group: str, ts: str, tie: str, bucket: str = "day") -> DataFrame:
    """Per ``group``: the longest time between consecutive rows ordered by ``(ts, tie)``.

    Output: group, gap_seconds (whole seconds, fractions truncated), gap_start,
    gap_end; the earliest such gap wins ties; a group with one row has NULLs.
    """
    r = rows.select(F.col(group).alias("g"), F.col(ts).alias("ts"), F.col(tie).alias("tie"))
    r = r.withColumn("b", F.date_trunc(bucket, F.col("ts").cast("timestamp")).cast("timestamp_ntz"))
    # gaps inside each bucket
    w = Window.partitionBy("g", "b").orderBy("ts", "tie")
    inner = (r.withColumn("prev", F.lag("ts").over(w)).where(F.col("prev").isNotNull())
             .select("g", F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end")))
    # gaps between consecutive non-empty buckets, from one row per bucket
    ends = r.groupBy("g", "b").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    wb = Window.partitionBy("g").orderBy("b")
    cross = (ends.withColumn("prev_last", F.lag("last_ts").over(wb)).where(F.col("prev_last").isNotNull())
             .select("g", F.col("prev_last").alias("gap_start"), F.col("first_ts").alias("gap_end")))
    gaps = inner.unionByName(cross)
    gaps = gaps.withColumn("gap_us", micros_between(F.col("gap_start"), F.col("gap_end")))
    age = micros_between(F.col("gap_start"), F.lit("2100-01-01 00:00:00").cast("timestamp_ntz"))
    best = gaps.groupBy("g").agg(
        F.max_by(F.struct("gap_us", "gap_start", "gap_end"),
                 F.struct(F.col("gap_us"), age.alias("early"))
                 ).alias("m"))
    groups = r.select("g").distinct()
    out = groups.join(best, "g", "left")
    return out.select(
        F.col("g").alias(group),
        F.floor(F.col("m.gap_us") / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
        F.col("m.gap_start").alias("gap_start"),
        F.col("m.gap_end").alias("gap_end"),
    )


def value_changes(rows: DataFrame, group: list[str], order: list[str], value: str, ts: str,
                  bucket: str = "day") -> DataFrame:
    """Rows whose ``value`` differs from the previous row's in the same group.

    Rows are ordered by ``order`` inside ``group`` (``order`` starts with the
    timestamp ``ts``).  Adds ``old_value``; the first row of a group gives
    nothing.  As in :func:`longest_gaps`, rows are windowed per (group, time
    bucket) and each bucket's first row is compared with the previous bucket's
    last value, taken from one summary row per bucket.
    """
    r = rows.withColumn("_b", F.date_trunc(bucket, F.col(ts).cast("timestamp")))
    ordk = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*group, "_b").orderBy(*order)
    r = r.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    inner = r.where(F.col("_rn") > 1).withColumn("old_value", F.col("_prev"))
    summary = r.groupBy(*group, "_b").agg(F.max_by(F.col(value), ordk).alias("_last"))
    wb = Window.partitionBy(*group).orderBy("_b")
    summary = summary.withColumn("old_value", F.lag("_last").over(wb)).drop("_last")
    firsts = r.where(F.col("_rn") == 1).join(summary, [*group, "_b"], "inner")
    both = inner.unionByName(firsts.select(*inner.columns))
    changed = both.where(F.col("old_value").isNotNull() & (F.col("old_value") != F.col(value)))
    return changed.drop("_b", "_prev", "_rn")


def longest_runs(rows: DataFrame, group: list[str], order: list[str], flag: str, ts: str,
                 bucket: str = "day") -> DataFrame:
    """Per group: the longest run of consecutive rows (ordered by ``order``) whose ``flag`` is TRUE.

    Output: the group columns, ``longest_run`` (0 when no row is flagged) and
    ``n_flagged``.  As in :func:`longest_gaps`, rows are windowed per (group,
    time bucket).  Each bucket is summed up as one row: its length, its
    flagged prefix and suffix, whether it is flagged throughout, and its
    longest inner run.  A run crossing bucket borders is the suffix of the
    last broken bucket, the whole flagged buckets after it and the prefix of
    the next broken one, found by numbering the broken buckets in order.
    """
    r = rows.select(*group, *order, F.coalesce(F.col(flag), F.lit(False)).alias("_f"),
                    F.date_trunc(bucket, F.col(ts).cast("timestamp")).alias("_b"))
    w = Window.partitionBy(*group, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # breaks seen so far: runs are the flagged rows sharing one break count
    r = r.withColumn("_k", F.sum(F.when(~F.col("_f"), 1).otherwise(0)).over(w))
    runs = (r.where("_f").groupBy(*group, "_b", "_k").agg(F.count(F.lit(1)).alias("_n")))
    per_bucket_runs = runs.groupBy(*group, "_b").agg(
        F.max("_n").alias("inner"),
        F.max(F.when(F.col("_k") == 0, F.col("_n"))).alias("prefix"),
        F.max_by("_n", "_k").alias("last_run"),
        F.max("_k").alias("last_run_k"))
    per_bucket = r.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("len"),
                                             F.count_if("_f").alias("n_flagged"),
                                             F.max("_k").alias("n_breaks"))
    s = per_bucket.join(per_bucket_runs, [*group, "_b"], "left")
    s = s.select(*group, "_b", "len", "n_flagged", F.coalesce("inner", F.lit(0)).alias("inner"),
                 F.coalesce("prefix", F.lit(0)).alias("prefix"),
                 F.when(F.col("last_run_k") == F.col("n_breaks"), F.col("last_run")).otherwise(0).alias("suffix"),
                 (F.col("n_breaks") == 0).alias("whole"))
    wb = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("isle", F.sum(F.when(~F.col("whole"), 1).otherwise(0)).over(wb))
    # island i: the broken bucket numbered i (absent for i = 0) and the whole buckets after it
    isles = s.groupBy(*group, "isle").agg(
        F.sum(F.when(F.col("whole"), F.col("len")).otherwise(0)).alias("whole_len"),
        F.max(F.when(~F.col("whole"), F.col("suffix"))).alias("head_suffix"),
        F.max(F.when(~F.col("whole"), F.col("prefix"))).alias("head_prefix"))
    nxt = isles.select(*group, (F.col("isle") - 1).alias("isle"), F.col("head_prefix").alias("next_prefix"))
    cross = isles.join(nxt, [*group, "isle"], "left").select(
        *group, (F.coalesce("head_suffix", F.lit(0)) + F.col("whole_len")
                 + F.coalesce("next_prefix", F.lit(0))).alias("run"))
    inner = s.select(*group, F.col("inner").alias("run"))
    best = inner.unionByName(cross).groupBy(*group).agg(F.max("run").cast("bigint").alias("longest_run"))
    counts = s.groupBy(*group).agg(F.sum("n_flagged").cast("bigint").alias("n_flagged"))
    return counts.join(best, group, "inner").select(*group, "longest_run", "n_flagged")
