"""Versions replace parts, survive failed writes and keep the schema of empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chanlake.sources.versions import VersionedTable, hash_buckets


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "id long, text string")


def found(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_a_small_change_leaves_other_folders_alone(spark, workdir):
    table = VersionedTable(spark, str(workdir), hash_buckets("id", 0))
    table.put(spark.range(1000).select("id", F.lit("old").alias("text")))
    before, new = dict(table.folders), rows(spark, (5, "new"), (2000, "new"))
    touched = table.parts_of(new)
    table.put(table.read(touched).join(new, "id", "left_anti").unionByName(new), touched)
    assert len(before) == 16 and {p for p in before if before[p] != table.folders[p]} == touched and len(touched) <= 2
    again = VersionedTable(spark, str(workdir))
    assert again.layout == table.layout and again.version == 1
    assert found(again) == sorted([(i, "new" if i == 5 else "old") for i in range(1000)] + [(2000, "new")])


def test_a_failed_write_leaves_the_old_version(spark, workdir):
    table = VersionedTable(spark, str(workdir))
    table.put(rows(spark, (1, "a")))
    with pytest.raises(Exception):
        table.put(rows(spark, (2, "b"), (3, "c")).withColumn("text", F.when(F.col("id") < 3, "b").otherwise(F.raise_error(F.lit("broken")))))
    assert found(table) == found(VersionedTable(spark, str(workdir))) == [(1, "a")]
    with pytest.raises(ValueError):
        table.put(rows(spark, (2, "b")), version=0)


def test_empty_tables_and_parts(spark, workdir):
    table = VersionedTable(spark, str(workdir), "id % 3")
    table.put(rows(spark))
    assert found(table) == [] and VersionedTable(spark, str(workdir)).read().columns == ["id", "text"]
    table.put(rows(spark, (1, "a"), (2, None), (3, "x")), set())
    table.put(rows(spark, (4, "x")), set())
    assert found(table) == [(1, "a"), (2, None), (3, "x"), (4, "x")]
    assert sorted(r["id"] for r in table.read({"1"}).collect()) == [1, 4]
    table.put(rows(spark), {"1"})
    assert found(table) == [(2, None), (3, "x")] and table.folders.keys() == {"0", "2"}


def test_folders_of_old_versions_are_deleted(spark, workdir):
    table = VersionedTable(spark, str(workdir), keep=2)
    for i in range(4):
        table.put(rows(spark, (i, "a")))
    assert len([p for p in (workdir / "data").glob("*/*") if p.is_dir()]) == 2
    assert found(table) == [(3, "a")]
