"""Builders for small hand-written inputs."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.tables import TABLE_COLUMNS


def schema_of(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name])


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema_of(name))


def write_tables(spark: SparkSession, folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write small input tables as Parquet files named like the real ones; missing tables are empty."""
    for name in TABLE_COLUMNS:
        rows = tables.get(name, [])
        table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def msg(**fields) -> str:
    """A message payload as JSON text; ``absent`` fields are left out."""
    return json.dumps({k: v for k, v in fields.items() if v != "absent"}, ensure_ascii=False)


def raw_frame(spark: SparkSession, rows: list[tuple[int, str | None, str]]) -> DataFrame:
    """An existing raw table (id, channel_name, message JSON) with a fixed load time."""
    df = spark.createDataFrame(rows, "id bigint, channel_name string, message string")
    return df.select("id", "channel_name", F.parse_json("message").alias("message"),
                     F.lit("2025-01-05 00:00:00").cast("timestamp_ntz").alias("scraped_at"))
