"""End-to-end warehouse jobs: lake to raw, raw to star schema.

``model(spark, data_dir)`` returns the whole chain as lazy DataFrames, so a
report that reads only the fact lets Catalyst prune everything it does not
use.  The ``load_*`` and ``build_*`` jobs also write their tables and return
the read-back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import marts, staging as stg, upsert
from chanlake.session import fresh_dir
from chanlake.sources import lake, tables
from chanlake.sources.tables import read_table


@dataclass
class Model:
    """The lazily evaluated warehouse over one raw table."""

    raw: DataFrame
    staging: DataFrame
    dim_channels: DataFrame
    dim_dates: DataFrame
    fact_named: DataFrame  # the fact plus its channel_name

    @property
    def fact(self) -> DataFrame:
        return marts.fact_columns(self.fact_named)


def model_over(raw: DataFrame, message_id: Column | None = None) -> Model:
    """The warehouse over ``raw``, with the payload's own ids unless ``message_id`` gives others."""
    s = stg.build_staging(raw, message_id)
    return Model(raw, s, marts.build_dim_channels(s), marts.build_dim_dates(s), marts.build_fact(s))


def existing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table left by earlier loads, with its payload parsed."""
    r = read_table(spark, data_dir, "raw_messages")
    return r.select("id", "channel_name", F.try_parse_json("message").alias("message"), "scraped_at")


def loaded_raw(spark: SparkSession, data_dir: str, load_time: Column | None = None) -> DataFrame:
    """The raw table after upserting every accepted lake line (lazy)."""
    raw = read_table(spark, data_dir, "raw_messages")
    accepted = lake.accepted_lines(read_table(spark, data_dir, "lake_messages"))
    return upsert.upsert_by_id(raw, accepted, load_time)


def model(spark: SparkSession, data_dir: str, load_time: Column | None = None) -> Model:
    """Staging, dimensions and fact over the raw table after loading the lake (lazy)."""
    return model_over(loaded_raw(spark, data_dir, load_time))


def model_before_load(spark: SparkSession, data_dir: str) -> Model:
    """The warehouse over the existing raw table alone, before the lake is loaded."""
    return model_over(existing_raw(spark, data_dir))


def fact_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with ``channel_name`` from the channel dimension."""
    return model(spark, data_dir).fact_named
