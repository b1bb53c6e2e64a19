"""Set-based upserts of landed messages into the raw table.

The raw table has ``(id, channel_name, message, scraped_at)``.  A load takes
the existing rows first and then the new messages in a fixed order; per key the
first occurrence fixes ``channel_name`` and the last occurrence supplies the
payload.  ``scraped_at`` is the load time for every key a new message carries.

Both upserts are one ``groupBy`` on the key with ``min_by``/``max_by`` over an
order struct, so the shuffle happens once and map-side partial aggregation
collapses repeated keys (re-landed history) before it.  A new payload travels
once, as the text that also orders lines at one position, and only the last
one of each key is parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.payload import parse_payload

RAW_SCHEMA = "id bigint, channel_name string, message variant, scraped_at timestamp_ntz"


def _order(src: int, *parts: Column) -> Column:
    names = ["src", "k1", "k2", "k3", "k4", "k5"]
    cols = [F.lit(src)] + list(parts)
    return F.struct(*[c.alias(n) for c, n in zip(cols, names)])


def _existing(raw: DataFrame) -> DataFrame:
    """Existing raw rows, placed before any new message."""
    nulls = [F.lit(None).cast(t) for t in ("date", "string", "timestamp_ntz", "int", "string")]
    msg = raw["message"]
    v = F.try_parse_json(msg) if dict(raw.dtypes)["message"] == "string" else msg
    return raw.select(
        F.col("id"),
        F.col("channel_name").alias("ch"),
        _order(0, *nulls).alias("ord"),
        v.alias("old_message"), F.col("scraped_at").alias("old_time"),
    )


def _incoming(lines: DataFrame) -> DataFrame:
    """Accepted lake lines in (scrape_date, channel_name, landed_at, pos, payload) order."""
    return lines.select(
        F.col("id"),
        F.col("payload_channel").alias("ch"),
        _order(1, F.col("scrape_date"), F.col("channel_name"), F.col("landed_at"), F.col("pos"),
               F.col("payload")).alias("ord"),
    )


def _incoming_files(rows: DataFrame) -> DataFrame:
    """Accepted array-file messages in (path, element position) order."""
    nulls = [F.lit(None).cast(t) for t in ("timestamp_ntz", "int", "string")]
    return rows.select(
        F.col("id"),
        F.col("payload_channel").alias("ch"),
        _order(1, F.lit(None).cast("date"), F.col("path"), *nulls[:1], F.col("pos"), F.col("payload")).alias("ord"),
    )


def _merge(raw: DataFrame, incoming: DataFrame, keys: list[str], load_time: Column | None) -> DataFrame:
    """One row per key: the last payload, the load time if a new line carries the key, and the first channel."""
    rows = _existing(raw).unionByName(incoming, allowMissingColumns=True)
    aggs = [F.max("ord").alias("last"), F.any_value("old_message", F.lit(True)).alias("old_message"),
            F.max("old_time").alias("old_time")]
    if "ch" not in keys:
        aggs.append(F.min_by("ch", "ord").alias("ch"))
    merged = rows.groupBy(*keys).agg(*aggs)
    is_new = F.col("last.src") == 1
    now = (F.localtimestamp() if load_time is None else load_time).cast("timestamp_ntz")
    return merged.select(
        F.col("id"), F.col("ch").alias("channel_name"),
        F.when(is_new, parse_payload(F.col("last.k5"))).otherwise(F.col("old_message")).alias("message"),
        F.when(is_new, now).otherwise(F.col("old_time")).alias("scraped_at"))


def upsert_by_id(raw: DataFrame, accepted: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Merge accepted lake lines into ``raw`` keyed by message id alone.

    The first occurrence's channel is kept for good, so ids that collide
    across channels keep one row credited to the first channel seen.
    """
    return _merge(raw, _incoming(accepted), ["id"], load_time)


def upsert_by_channel(raw: DataFrame, accepted: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Merge accepted lake lines keyed by ``(channel_name, id)``; colliding ids all survive.

    A line's channel is its payload's ``channel_name``; NULL is a key of its own.
    Output columns: channel_name, id, message, scraped_at.
    """
    return _merge(raw, _incoming(accepted), ["ch", "id"], load_time).select("channel_name", "id", "message", "scraped_at")


def upsert_files_by_id(raw: DataFrame, accepted: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Merge accepted array-file messages into ``raw`` keyed by id, files ordered by path."""
    return _merge(raw, _incoming_files(accepted), ["id"], load_time)
