"""Incremental maintenance of the date-partitioned message fact.

A refresh rewrites only the ``date_key`` parts it touches: those that new rows
land in and those that replaced rows leave.  They are published together as the
next version of the table, so a refresh that fails changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.sources.versions import VersionedTable


def high_water_filter(rows: DataFrame, target: DataFrame, ts: str = "message_date") -> DataFrame:
    """Rows strictly newer than the target's newest ``ts`` (an uncorrelated scalar subquery).

    An empty target has no newest value, so nothing passes, as in the model
    this reproduces; callers treat an empty target as a first run.
    """
    return rows.where(F.col(ts) > target.select(F.max(ts)).scalar())


def sync_schema(target: DataFrame, model_schema) -> DataFrame:
    """Project ``target`` onto the model's columns: cast shared ones, add missing ones as NULL, drop the rest."""
    have = dict(target.dtypes)
    cols = []
    for f in model_schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def merge_by_key(table: VersionedTable, delta: DataFrame, key: str = "message_id", keys: DataFrame | None = None,
                 version: int | None = None) -> None:
    """Put ``delta`` in place of the rows of ``table`` that share its keys, or those in ``keys`` where given.

    No stale copy of a replaced row survives, including one that moved to
    another part.  When the table's columns differ from the delta's, it is
    rewritten once onto the delta's schema, without backfill.
    """
    keys = (delta if keys is None else keys).select(key).distinct()
    current = table.read()
    if set(current.dtypes) != set(delta.dtypes):
        table.put(sync_schema(current, delta.schema).join(keys, key, "left_anti").unionByName(delta), version=version)
        return
    replaced = table.parts_of(current.join(keys, key, "left_semi"))
    if not replaced:
        table.put(delta, set(), version)
        return
    affected = replaced | table.parts_of(delta)
    table.put(table.read(affected).join(keys, key, "left_anti").unionByName(delta), affected, version)


def changed_rows(model: DataFrame, target: DataFrame, key: str = "message_id", json_cols: tuple = ()) -> DataFrame:
    """Model rows absent from the target or differing in any column (JSON columns compared as values)."""
    def canon(df, suffix):
        out = [F.col(key)]
        for c in model.columns:
            if c == key:
                continue
            v = F.to_json(F.col(c)) if c in json_cols else F.col(c)
            out.append(v.alias(c + suffix))
        return df.select(*out)
    t = canon(target, "_t").withColumn("_in_target", F.lit(True))
    j = model.join(t, key, "left")
    same: Column = F.lit(True)
    for c in model.columns:
        if c == key:
            continue
        v = F.to_json(F.col(c)) if c in json_cols else F.col(c)
        same = same & v.eqNullSafe(F.col(c + "_t"))
    reason = F.when(F.col("_in_target").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return j.withColumn("_change", reason).where(F.col("_change").isNotNull()).select(*model.columns, "_change")
