"""Readers for the input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import prepare

# Column types of the input tables; reads select and cast to these so that a
# job never depends on how a writer encoded timestamps.
TABLE_COLUMNS = {
    "channel_registry": [("channel_name", "string"), ("channel_link", "string"), ("added_at", "timestamp_ntz")],
    "product_lexicon": [("term", "string"), ("product", "string")],
    "lake_messages": [("scrape_date", "date"), ("channel_name", "string"), ("landed_at", "timestamp_ntz"),
                      ("pos", "int"), ("payload", "string")],
    "lake_files": [("path", "string"), ("content", "string")],
    "raw_messages": [("id", "bigint"), ("channel_name", "string"), ("message", "string"),
                     ("scraped_at", "timestamp_ntz")],
    "channel_archive": [("channel_link", "string"), ("message", "string"), ("exported_at", "timestamp_ntz")],
    "image_files": [("path", "string"), ("modification_time", "timestamp_ntz"), ("length", "bigint"),
                    ("content", "binary")],
    "object_detections": [("image_path", "string"), ("channel_name", "string"), ("message_id", "bigint"),
                          ("object_class", "string"), ("confidence", "double"),
                          ("box", "struct<x_min:double,y_min:double,x_max:double,y_max:double>"),
                          ("model_version", "string"), ("detected_at", "timestamp_ntz")],
    "image_hashes": [("image_path", "string"), ("phash", "bigint"), ("width", "int"), ("height", "int")],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared column types."""
    prepare(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cols = TABLE_COLUMNS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])
