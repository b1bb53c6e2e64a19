"""Building and refreshing the published warehouse tables.

``build_*`` jobs write their table in full and return the read-back.  The
refresh jobs start from a fact built over the existing raw table, load the
lake, rebuild both dimensions and then merge into the fact either only rows
newer than its newest (the high-water rule) or every new or changed row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import incremental as I
from chanlake.operators import marts
from chanlake.operators.staging import STAGING_COLUMNS, publish_view
from chanlake.plans import quality
from chanlake.plans.warehouse import Model, model, model_before_load, model_over
from chanlake.session import fresh_dir
from chanlake.sources import store
from chanlake.plans.loads import RAW_COLUMNS
from chanlake.operators import upsert
from chanlake.sources import lake
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable


@dataclass
class Published:
    """Folders of one published warehouse."""

    dim_channels: str
    dim_dates: str
    fct_messages: str


def publish_dimensions(spark: SparkSession, m: Model, root: str) -> Published:
    """Replace both dimension tables in full from the model's staging."""
    p = Published(f"{root}/dim_channels", f"{root}/dim_dates", f"{root}/fct_messages")
    store.write(m.dim_channels, p.dim_channels)
    store.write(m.dim_dates, p.dim_dates)
    return p


def publish_fact(spark: SparkSession, m: Model, path: str) -> DataFrame:
    """Publish the fact in parts by date_key, in place of any earlier fact, and read it back."""
    VersionedTable(spark, path, "date_key").put(m.fact)
    return read_fact(spark, path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the fact at ``path``."""
    return VersionedTable(spark, path).read().select(*marts.FACT_COLUMNS)


def build_staging(spark: SparkSession, data_dir: str, load_time: Column | None = None) -> DataFrame:
    """Type the loaded raw messages into staging and publish it as a named view."""
    return publish_view(model(spark, data_dir, load_time).staging).select(*STAGING_COLUMNS)


def build_dim_channels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the channel dimension in full and read it back."""
    out_dir = out_dir or fresh_dir(spark, "dim_channels")
    store.write(model(spark, data_dir).dim_channels, out_dir)
    return store.read(spark, out_dir, ["channel_id", "channel_name"])


def build_dim_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the calendar dimension in full and read it back."""
    out_dir = out_dir or fresh_dir(spark, "dim_dates")
    store.write(model(spark, data_dir).dim_dates, out_dir)
    return store.read(spark, out_dir, marts.DIM_DATES_COLUMNS)


def build_fact_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build both dimensions, then the message fact in full, partitioned by date_key."""
    root = root or fresh_dir(spark, "warehouse")
    m = _loaded_model(spark, data_dir, root)
    p = publish_dimensions(spark, m, root)
    return publish_fact(spark, m, p.fct_messages)


def _loaded_model(spark: SparkSession, data_dir: str, root: str, load_time: Column | None = None) -> Model:
    """Load the lake into a written raw table under ``root`` and model over its read-back.

    Writing the merged raw table once means the several actions of a refresh
    read it instead of re-running the lake upsert each time.
    """
    raw_dir = f"{root}/raw_messages"
    store.create_if_absent(spark, raw_dir, upsert.RAW_SCHEMA)
    raw_in = read_table(spark, data_dir, "raw_messages")
    lines = read_table(spark, data_dir, "lake_messages")
    store.write(lake.load_audit(lines), f"{root}/load_audit")
    store.write(upsert.upsert_by_id(raw_in, lake.accepted_lines(lines), load_time), raw_dir)
    return model_over(store.read(spark, raw_dir, RAW_COLUMNS))


def _target(spark: SparkSession, data_dir: str, root: str) -> str:
    """The existing fact: built over the raw table before this load."""
    path = f"{root}/fct_messages"
    publish_fact(spark, model_before_load(spark, data_dir), path)
    return path


def refresh_fact(spark: SparkSession, m: Model, target_path: str, root: str, late: str = "drop") -> str:
    """Rebuild both dimensions from ``m`` and merge its fact into the target.

    ``late="drop"`` merges only rows strictly newer than the target's newest
    message_date, as the original model does; ``late="merge"`` merges every
    new or changed row.  An empty target is a first run and takes the whole
    model.  Returns the fact's path.
    """
    publish_dimensions(spark, m, root)
    table = VersionedTable(spark, target_path)
    target, new = table.read(), m.fact
    if target.isEmpty():
        table.put(new)
        return target_path
    if late == "drop":
        delta = I.high_water_filter(new, target)
    elif late == "merge":
        delta = I.changed_rows(new, target, json_cols=("raw_message_json",)).drop("_change")
    else:
        raise ValueError(f"late must be 'drop' or 'merge', not {late!r}")
    delta = store.written(spark, delta, "fct_delta")
    if not delta.isEmpty():
        I.merge_by_key(table, delta)
    return target_path


def refresh_fact_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the existing fact with only messages newer than its newest."""
    root = root or fresh_dir(spark, "warehouse")
    path = refresh_fact(spark, _loaded_model(spark, data_dir, root), _target(spark, data_dir, root), root, "drop")
    return read_fact(spark, path)


def refresh_fact_merge_late(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the existing fact with every new or changed message, late ones included."""
    root = root or fresh_dir(spark, "warehouse")
    path = refresh_fact(spark, _loaded_model(spark, data_dir, root), _target(spark, data_dir, root), root, "merge")
    return read_fact(spark, path)


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-model rows at or before the target's newest date that the high-water refresh leaves out."""
    target = model_before_load(spark, data_dir).fact
    new = model(spark, data_dir).fact
    cut = target.select(F.max("message_date")).scalar()
    late = new.where(F.col("message_date") <= cut)
    ch = I.changed_rows(late, target, json_cols=("raw_message_json",))
    reason = F.when(F.col("_change") == "new", F.lit("late_new")).otherwise(F.lit("changed"))
    return ch.select("message_id", "channel_id", "message_date", reason.alias("reason"))


def warehouse_refresh(spark: SparkSession, data_dir: str, load_time: Column | None = None,
                      root: str | None = None) -> DataFrame:
    """The whole refresh: load the lake into raw, publish staging, replace dimensions, refresh the fact, check.

    A failing check does not stop the run; the check report is written next
    to the tables.  Running it again on the same lake changes no fact row.
    """
    root = root or fresh_dir(spark, "warehouse")
    target_path = _target(spark, data_dir, root)
    m = _loaded_model(spark, data_dir, root, load_time)
    publish_view(m.staging)
    path = refresh_fact(spark, m, target_path, root, "drop")
    fact = read_fact(spark, path)
    checked = Model(m.raw, m.staging, store.read(spark, f"{root}/dim_channels"),
                    store.read(spark, f"{root}/dim_dates"), fact.withColumn("channel_name", F.lit(None)))
    store.write(quality.check_report_of(checked), f"{root}/check_report")
    return fact
