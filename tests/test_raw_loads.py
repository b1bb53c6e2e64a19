"""Loads into a raw table that exists, detection coverage, and gaps across a clock change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chanlake.operators.sequences import longest_gaps
from chanlake.plans.loads import load_lake_to_raw
from tests.helpers import msg, write_tables

DAY, LANDED = dt.date(2024, 9, 2), dt.datetime(2024, 9, 2, 8)


def line(i: int, **fields) -> tuple:
    fields = {"id": i, "channel_name": "a", "date": "2024-09-01T10:00:00+00:00", "message": f"text {i}", **fields}
    return DAY, "a", LANDED, i, msg(**fields)


def test_two_loads_into_one_table_keep_both(spark, workdir):
    raw = str(workdir / "raw")
    for name, lines in (("one", [line(1), line(2)]), ("two", [line(2, message="edited"), line(3)])):
        data = write_tables(spark, workdir / name, {"lake_messages": lines, "raw_messages": [(9, "b", msg(id=9), LANDED)]})
        out = load_lake_to_raw(spark, data, raw_dir=raw)
    found = {r["id"]: r["text"] for r in out.select("id", F.try_variant_get("message", "$.message", "string").alias("text")).collect()}
    assert found == {1: "text 1", 2: "edited", 3: "text 3", 9: None}


def test_gaps_do_not_depend_on_the_session_zone(spark):
    rows = spark.createDataFrame([("a", "2024-03-30 12:00:00", 1), ("a", "2024-03-31 12:00:00", 2)], "g string, t string, i int").select(
        "g", F.col("t").cast("timestamp_ntz").alias("t"), "i")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert longest_gaps(rows, "g", "t", "i").first()["gap_seconds"] == 86_400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
