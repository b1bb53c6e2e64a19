"""Streams over the raw change feed: fact refresh and product mentions.

Both read the log of rows that the streaming raw load touched.  A batch may hold
several arrivals, of which only the last change of each row counts.  Each batch
replaces the changed messages in its targets, and only in the parts they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.operators import incremental as I
from chanlake.operators import marts
from chanlake.operators.mentions import mention_lines
from chanlake.plans.warehouse import existing_raw, model_over
from chanlake.session import fresh_dir, prepare
from chanlake.sources import store
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable, hash_buckets
from chanlake.streaming.epochs import EpochTable, file_stream, run_available
from chanlake.streaming.ingest import CHANGE_SCHEMA, stream_lake_to_raw_into


def _changes_stream(spark: SparkSession, work: str) -> DataFrame:
    return file_stream(spark, f"{work}/raw_changes/*", CHANGE_SCHEMA)


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each raw row; one read of the log may cover several arrivals."""
    columns = [c for c in changes.columns if c not in ("id", "seq")]
    return changes.groupBy("id").agg(F.max_by(F.struct(*columns), "seq").alias("row")).select("id", "row.*")


def stream_fact_refresh(spark: SparkSession, data_dir: str, late: str = "merge", work: str | None = None,
                        source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep both dimensions and the fact current as raw rows change.

    The target starts as the fact over the existing raw table.  Each batch
    folds the last change of each raw row into the rows seen so far, rebuilds
    both dimensions from them and merges the changed rows into the fact: all of
    them with ``late="merge"``, only those newer than the fact's newest with
    ``late="drop"``.  A message that leaves the model falls back to its row in
    the starting fact, as in a batch refresh, or goes if it had none.
    """
    prepare(spark)
    work = (work or fresh_dir(spark, "stream_fact_refresh")).rstrip("/")
    stream_lake_to_raw_into(spark, data_dir, work, source, max_files)
    seen = VersionedTable(spark, f"{work}/raw_seen", hash_buckets("id", 0))
    start, fact = (VersionedTable(spark, f"{work}/{name}", "date_key") for name in ("fct_messages_start", "fct_messages"))
    if seen.version < 0:
        seen.put(existing_raw(spark, data_dir))
    for table in (start, fact):
        if table.version < 0:
            table.put(model_over(existing_raw(spark, data_dir)).fact)

    def handle(batch: DataFrame, epoch: int) -> None:
        changed = store.written(spark, last_changes(batch), "changed-rows")
        if seen.version <= epoch:
            touched = seen.parts_of(changed)
            seen.put(seen.read(touched).join(changed.select("id"), "id", "left_anti").unionByName(changed), touched, epoch + 1)
        m = model_over(seen.read())
        store.write(m.dim_channels, f"{work}/dim_channels")
        store.write(m.dim_dates, f"{work}/dim_dates")
        if fact.version > epoch:
            return
        delta, keys = model_over(changed).fact, None
        current = fact.read()
        if late == "drop":
            if not current.isEmpty():  # an empty fact takes every row, as a first run does
                delta = I.high_water_filter(delta, current)
        else:
            keys = changed.select(F.col("id").alias("message_id"))
            gone = keys.join(delta, "message_id", "left_anti")
            delta = delta.unionByName(start.read().join(gone, "message_id", "left_semi"))
        I.merge_by_key(fact, store.written(spark, delta, "fct_stream_delta"), keys=keys, version=epoch + 1)

    run_available(_changes_stream(spark, work), handle, f"{work}/checkpoints/fact_refresh")
    return fact.read().select(*marts.FACT_COLUMNS)


MENTION_COLUMNS = ["channel_name", "message_id", "line_no", "product"]


def ten_most_mentioned(mentions: DataFrame) -> DataFrame:
    """The ten products that most messages mention, ranked."""
    counts = mentions.groupBy("product").agg(F.count_distinct("message_id").alias("n_messages"))
    first = counts.orderBy(F.desc("n_messages"), F.col("product")).limit(10)
    by_count = Window.orderBy(F.desc("n_messages"), F.col("product"))
    return first.select(F.row_number().over(by_count).cast("int").alias("rank"), "product", "n_messages")


def stream_mentions_into(spark: SparkSession, data_dir: str, work: str, source: str | None = None,
                         max_files: int | None = None) -> tuple[VersionedTable, EpochTable]:
    """Maintain the mention table and the top-ten products from the raw change log."""
    prepare(spark)
    stream_lake_to_raw_into(spark, data_dir, work, source, max_files)
    lexicon = read_table(spark, data_dir, "product_lexicon")
    mentions = VersionedTable(spark, f"{work}/product_mentions", hash_buckets("message_id", 0))
    top = EpochTable(spark, f"{work}/top_products", keep=2)

    def mentions_of(raw: DataFrame) -> DataFrame:
        return mention_lines(model_over(raw).fact_named, lexicon).select(*MENTION_COLUMNS)

    if mentions.version < 0:
        mentions.put(mentions_of(existing_raw(spark, data_dir)))

    def handle(batch: DataFrame, epoch: int) -> None:
        if mentions.version <= epoch:
            changed = store.written(spark, last_changes(batch), "changed-rows")
            gone = changed.select(F.col("id").alias("message_id"))
            touched = mentions.parts_of(gone)
            now = mentions.read(touched).join(gone, "message_id", "left_anti").unionByName(mentions_of(changed))
            mentions.put(now, touched, epoch + 1)
        top.write(ten_most_mentioned(mentions.read()), epoch)

    run_available(_changes_stream(spark, work), handle, f"{work}/checkpoints/mentions")
    return mentions, top


def stream_product_mentions(spark: SparkSession, data_dir: str, work: str | None = None, source: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """The product mention table maintained as raw messages arrive and change."""
    work = (work or fresh_dir(spark, "stream_product_mentions")).rstrip("/")
    mentions, _ = stream_mentions_into(spark, data_dir, work, source, max_files)
    return mentions.read().select(*MENTION_COLUMNS)


def stream_top_products(spark: SparkSession, data_dir: str, work: str | None = None, source: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """The ten most mentioned products, republished after every batch."""
    work = (work or fresh_dir(spark, "stream_top_products")).rstrip("/")
    mentions, top = stream_mentions_into(spark, data_dir, work, source, max_files)
    last = top.latest_before()
    return ten_most_mentioned(mentions.read()) if last is None else top.read(last).select("rank", "product", "n_messages")
