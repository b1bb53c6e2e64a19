"""Incremental fact refresh: the high-water rule, late merges and partition upkeep."""

from __future__ import annotations

import datetime as dt

from chanlake.operators.incremental import high_water_filter, sync_schema
from chanlake.plans.refresh import (build_fact_messages, publish_fact, read_fact, refresh_fact, refresh_fact_incremental,
                                    refresh_fact_merge_late, warehouse_refresh)
from chanlake.plans.warehouse import model_over
from chanlake.sources.versions import VersionedTable
from tests.helpers import msg, raw_frame, write_tables
from tests.test_staging_marts import edge_rows


def changed_rows():
    rows = {r[0]: r for r in edge_rows()}
    rows[20] = (20, "alpha", msg(id=20, date="2025-01-02T09:00:01+00:00", message="new"))
    rows[21] = (21, "alpha", msg(id=21, date="2025-01-02T09:00:00+00:00", message="tie"))
    rows[22] = (22, "beta", msg(id=22, date="2024-12-31T10:00:00+00:00", message="late"))
    rows[1] = (1, "alpha", msg(id=1, date="2024-12-29T10:00:00+00:00", message="edited"))
    rows[4] = (4, "beta", msg(id=4, date="2025-01-03T08:00:00+00:00", message=None,
                              media={"_": "MessageMediaPhoto"}))
    rows[2] = (2, "alpha", msg(id=2, date="2024-12-31T01:00:00+00:00", message=""))
    return list(rows.values())


def run(spark, workdir, late):
    root = str(workdir)
    target = f"{root}/fct_messages"
    publish_fact(spark, model_over(raw_frame(spark, edge_rows())), target)
    new = model_over(raw_frame(spark, changed_rows()))
    path = refresh_fact(spark, new, target, root, late)
    return VersionedTable(spark, path).folders, {r.message_id: r for r in read_fact(spark, path).collect()}


def test_high_water_refresh(spark, workdir):
    days, fact = run(spark, workdir, "drop")
    assert sorted(fact) == [1, 2, 4, 5, 6, 10, 20]
    assert fact[1].message_text == "Paracetamol 50 birr"
    assert fact[4].date_key == 20250103 and fact[2].date_key == 20241229
    assert "20241230" not in days and "20250102" in days


def test_merge_late_equals_full_build(spark, workdir):
    days, fact = run(spark, workdir, "merge")
    full = {r.message_id: r for r in model_over(raw_frame(spark, changed_rows())).fact.collect()}
    assert sorted(fact) == sorted(full)
    for k in full:
        a, b = fact[k].asDict(), full[k].asDict()
        a["raw_message_json"] = str(a["raw_message_json"])
        b["raw_message_json"] = str(b["raw_message_json"])
        assert a == b
    assert "20241230" not in days and "20250102" in days


def test_empty_target_blocks_the_cutoff_alone(spark):
    fact = model_over(raw_frame(spark, edge_rows())).fact
    assert high_water_filter(fact, fact.limit(0)).count() == 0


def test_schema_sync_adds_and_retypes_without_backfill(spark):
    target = spark.createDataFrame([(1, 5, "x")], "message_id bigint, a int, b string")
    model = spark.createDataFrame([(2, 7, "y")], "message_id bigint, a bigint, c string")
    out = sync_schema(target, model.schema)
    assert out.dtypes == [("message_id", "bigint"), ("a", "bigint"), ("c", "string")]
    assert out.collect()[0].c is None


def test_first_run_from_an_empty_raw_table_takes_the_whole_model(spark, workdir):
    landed = dt.datetime(2024, 9, 2, 8)
    lines = [(landed.date(), "a", landed, i, msg(id=i, channel_name="a", date=f"2024-08-0{i}T10:00:00+00:00", message="x")) for i in (1, 2, 3)]
    data = write_tables(spark, workdir, {"lake_messages": lines})
    whole = {r.message_id for r in build_fact_messages(spark, data).collect()}
    for refresh in (refresh_fact_incremental, refresh_fact_merge_late, warehouse_refresh):
        assert {r.message_id for r in refresh(spark, data).collect()} == whole == {1, 2, 3}
