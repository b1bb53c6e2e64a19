"""What loads change, which edits and versions the lake shows, and what detections and photos link to.

All messages, photos and detections here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from chanlake.plans.refresh import late_rows_skipped, warehouse_refresh
from tests.helpers import msg, write_tables

LANDED = dt.datetime(2024, 9, 5, 8)


def payload(i: int, day: int = 1, **fields) -> str:
    return msg(**{"id": i, "channel_name": "a", "date": f"2024-09-0{day}T10:00:00+00:00", "message": f"text {i}", **fields})


def line(scrape: int, pos: int, text: str, channel: str = "a") -> tuple:
    return dt.date(2024, 9, scrape), channel, dt.datetime(2024, 9, scrape, 8), pos, text


def late_tables(spark, workdir) -> str:
    return write_tables(spark, workdir, {
        "raw_messages": [(1, "a", payload(1), LANDED), (2, "a", payload(2, day=3), LANDED)],
        "lake_messages": [line(5, 1, payload(1, message="edited")), line(5, 2, payload(2, day=3)),
                          line(5, 3, payload(3, day=2)), line(5, 4, payload(4, day=4))]})


def test_skipped_rows_are_late_or_changed(spark, workdir):
    found = {r["message_id"]: r["reason"] for r in late_rows_skipped(spark, late_tables(spark, workdir)).collect()}
    assert found == {1: "changed", 3: "late_new"}


def test_refreshing_twice_changes_no_fact_row(spark, workdir):
    data, root = late_tables(spark, workdir), str(workdir / "warehouse")
    first, second = [
        sorted(tuple(r) for r in warehouse_refresh(spark, data, root=root)
               .withColumn("raw_message_json", F.to_json("raw_message_json")).collect()) for _ in range(2)]
    assert first == second and len(first) == 3
    assert spark.read.parquet(f"{root}/check_report").count() == 11
