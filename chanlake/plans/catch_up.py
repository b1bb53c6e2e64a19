"""Catching up after an outage: one refresh per scrape date that was not processed yet.

The runs differ only in their cut-offs, and a run's cut-off is the newest date
that any run before it brought.  So all runs are worked out together, from the
state that each date gives to each message, and the tables are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.functions.payload import parse_payload
from chanlake.operators import incremental as I
from chanlake.operators import marts
from chanlake.operators.staging import typed_messages
from chanlake.plans.loads import load_new_lines
from chanlake.plans.refresh import publish_dimensions
from chanlake.plans.warehouse import existing_raw, model_over
from chanlake.session import fresh_dir
from chanlake.sources import lake, store
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable, hash_buckets

REPORT = ["scrape_date", "n_lines", "n_rejected", "n_raw", "n_written", "n_fact", "n_missing"]


def _tables(spark: SparkSession, data_dir: str, root: str) -> tuple[VersionedTable, VersionedTable]:
    """The raw table and the fact below ``root``, first built from ``raw_messages`` if they are new."""
    raw, fact = VersionedTable(spark, f"{root}/raw_messages"), VersionedTable(spark, f"{root}/fct_messages", "date_key")
    if raw.version < 0:
        rows = existing_raw(spark, data_dir)
        raw = VersionedTable(spark, raw.root, hash_buckets("id", rows.count()))
        raw.put(rows)
    if fact.version < 0:
        fact.put(model_over(raw.read()).fact)
    return raw, fact


def _states(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each message as the raw table holds it and as each scrape date leaves it, in the staging columns.

    ``scraped_at`` is the scrape date, NULL for the raw table's row, and
    ``in_model`` tells whether the fact's model takes the message in that state.
    """
    order = F.struct("channel_name", "landed_at", "pos", "payload")
    landed = accepted.groupBy("id", "scrape_date").agg(
        F.min_by("payload_channel", order).alias("channel_name"), F.max_by("payload", order).alias("payload"))
    rows = raw.select("id", "channel_name", "message", F.lit(None).cast("date").alias("scraped_at")).unionByName(
        landed.select("id", "channel_name", parse_payload(F.col("payload")).alias("message"), F.col("scrape_date").alias("scraped_at")))
    first = F.first("channel_name").over(Window.partitionBy("id").orderBy("scraped_at"))
    typed = typed_messages(rows.withColumn("channel_name", first), F.col("id"))
    has_content = F.col("message_text").isNotNull() | F.col("has_image")
    return typed.withColumn("in_model", has_content & F.col("channel_name").isNotNull() & F.col("message_date").isNotNull())


def _work_out(spark: SparkSession, raw: DataFrame, fact: DataFrame, lines: DataFrame, run: str) -> None:
    """Write what one run per scrape date of ``lines`` brings: the fact's new rows and, last, the report."""
    states = store.written(spark, _states(raw, lake.accepted_lines(lines)), "message-states")
    rejected = F.when(F.col("status") == "rejected", F.col("n_lines")).otherwise(0)
    dates = lake.load_audit(lines).groupBy("scrape_date").agg(F.sum("n_lines").alias("n_lines"), F.sum(rejected).alias("n_rejected"))
    newest = states.where("in_model").groupBy(F.col("scraped_at").alias("scrape_date")).agg(F.max("message_date").alias("newest"))
    # The windows over dates hold one row per scrape date.
    earlier = Window.orderBy("scrape_date").rowsBetween(Window.unboundedPreceding, -1)
    cuts = dates.join(newest, "scrape_date", "left").crossJoin(fact.agg(F.max("message_date").alias("start"))).select(
        F.col("scrape_date").alias("scraped_at"), F.greatest("start", F.max("newest").over(earlier)).alias("cut"))

    of_message = Window.partitionBy("message_id")
    so_far = of_message.orderBy("scraped_at")
    s = states.join(F.broadcast(cuts), "scraped_at", "left").join(
        fact.select("message_id", F.lit(True).alias("was_held")).distinct(), "message_id", "left")
    s = s.withColumn("was_held", F.col("was_held").isNotNull()).withColumn(
        "written", F.col("in_model") & F.col("scraped_at").isNotNull() & F.coalesce(F.col("message_date") > F.col("cut"), F.lit(True)))
    last = F.max(F.when(F.col("written"), F.col("scraped_at"))).over(of_message)
    store.write(marts.fact_columns(marts.build_fact(s.withColumn("last", last).where(F.col("written") & (F.col("last") == F.col("scraped_at"))))),
                f"{run}/rows")

    s = s.withColumn("held", F.col("was_held") | F.max("written").over(so_far))
    s = s.withColumn("missing", (F.col("in_model") & ~F.col("held")).cast("int"))
    s = s.select("scraped_at", "written", "missing", F.lag("missing", 1, 0).over(so_far).alias("missed"), F.row_number().over(so_far).alias("n"),
                 (F.col("held") & ~F.coalesce(F.lag("held").over(so_far), F.col("was_held"))).alias("added"))
    changes = s.groupBy("scraped_at").agg(
        F.count_if(F.col("n") == 1).alias("new"), F.count_if("written").alias("n_written"), F.count_if("added").alias("added"),
        F.sum(F.col("missing") - F.col("missed")).alias("missing"))
    total = Window.orderBy("day")
    report = (dates.join(changes, F.col("scrape_date") == F.col("scraped_at"), "full").withColumn("day", F.coalesce("scrape_date", "scraped_at"))
              .crossJoin(fact.agg(F.count("*").alias("held"))))
    report = report.select(
        F.col("day").alias("scrape_date"), "n_lines", "n_rejected", F.sum("new").over(total).alias("n_raw"),
        F.coalesce("n_written", F.lit(0)).alias("n_written"), (F.col("held") + F.coalesce(F.sum("added").over(total), F.lit(0))).alias("n_fact"),
        F.sum("missing").over(total).alias("n_missing"))
    store.write(report.where("scrape_date IS NOT NULL").select(
        "scrape_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in REPORT[1:]]), f"{run}/report")


def _publish(spark: SparkSession, raw: VersionedTable, fact: VersionedTable, lines: DataFrame, run: str) -> None:
    """Bring the tables to the state after the run; doing so again changes nothing."""
    load_new_lines(raw, lake.accepted_lines(lines))
    rows = store.read(spark, f"{run}/rows")
    if not rows.isEmpty():
        I.merge_by_key(fact, rows)
    publish_dimensions(spark, model_over(raw.read()), fact.root.rsplit("/", 1)[0])
    fs, done = store._fs_path(spark, f"{run}/published")
    fs.mkdirs(done)


def catch_up_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse at ``root`` as one run per scrape date of the lake would, oldest first, and report what each brought.

    Each run has its own cut-off: it takes only messages newer than the newest
    one that the run before left in the fact.  The reports are kept below
    ``runs``; dates that have one are skipped.  A catch-up that stopped while the
    tables were written is completed by the next one.

    Output per scrape date: its lines, those in rejected batches, the rows of the
    raw table after the run, the rows that the run added or replaced in the fact,
    the fact's rows after it, and the messages that the fact lacks (late ones).
    """
    root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
    lines = read_table(spark, data_dir, "lake_messages")
    raw, fact = _tables(spark, data_dir, root)
    runs: list[str] = []
    while store.exists(spark, f"{root}/runs/{len(runs)}/report/_SUCCESS"):
        runs.append(f"{root}/runs/{len(runs)}")

    def reports() -> DataFrame:
        return spark.read.parquet(*[f"{run}/report" for run in runs])

    def of_last_run() -> DataFrame:
        return lines.join(F.broadcast(store.read(spark, f"{runs[-1]}/report", ["scrape_date"])), "scrape_date", "left_semi")

    if runs and not store.exists(spark, f"{runs[-1]}/published"):
        _publish(spark, raw, fact, of_last_run(), runs[-1])
    due = lines.join(F.broadcast(reports().select("scrape_date")), "scrape_date", "left_anti") if runs else lines
    if not runs or not due.isEmpty():
        run = f"{root}/runs/{len(runs)}"
        _work_out(spark, raw.read(), fact.read(), due, run)
        runs.append(run)
        _publish(spark, raw, fact, of_last_run(), run)
    return reports()
