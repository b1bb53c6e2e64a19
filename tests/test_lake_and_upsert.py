"""Lake parsing, batch rejection, array files and the upsert order rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chanlake.operators import upsert
from chanlake.sources import lake
from tests.helpers import msg, table



def load_time(text: str = "2025-02-01 00:00:00"):
    return F.lit(text).cast("timestamp_ntz")


def lines(spark, rows):
    """rows: (scrape_date, channel, landed_at, pos, payload)"""
    return table(spark, "lake_messages", [(dt.date.fromisoformat(d), c, dt.datetime.fromisoformat(t), p, pl)
                                          for d, c, t, p, pl in rows])


def test_bad_line_rejects_its_whole_batch(spark):
    ls = lines(spark, [
        ("2024-09-02", "a", "2024-09-02 01:00:00", 0, msg(id=1, channel_name="a")),
        ("2024-09-02", "a", "2024-09-02 01:00:00", 1, msg(channel_name="a")),         # no id
        ("2024-09-02", "a", "2024-09-02 02:00:00", 0, msg(id="7", channel_name="a")),  # digit string
        ("2024-09-02", "b", "2024-09-02 01:00:00", 0, '{"id": 3, "channel_name"'),     # truncated
        ("2024-09-02", "c", "2024-09-02 01:00:00", 0, msg(id=1.5)),                    # not an integer
        ("2024-09-02", "d", "2024-09-02 01:00:00", 0, "[5]"),                          # not an object
    ])
    audit = {(r.channel_name, r.landed_at.hour): (r.n_lines, r.n_bad, r.status, r.n_messages)
             for r in lake.load_audit(ls).collect()}
    assert audit == {("a", 1): (2, 1, "rejected", 0), ("a", 2): (1, 0, "loaded", 1),
                     ("b", 1): (1, 1, "rejected", 0), ("c", 1): (1, 1, "rejected", 0),
                     ("d", 1): (1, 1, "rejected", 0)}
    assert [r.id for r in lake.accepted_lines(ls).collect()] == [7]


def test_upsert_order_first_channel_last_payload(spark):
    existing = spark.createDataFrame([], "id bigint, channel_name string, message string, scraped_at timestamp_ntz")
    ls = lines(spark, [
        ("2024-09-02", "alpha", "2024-09-02 01:00:00", 0, msg(id=1, channel_name="alpha", message="a")),
        ("2024-09-02", "alpha", "2024-09-02 01:00:00", 1, msg(id=2, channel_name="alpha", message="b")),
        ("2024-09-02", "alpha", "2024-09-02 02:00:00", 0, msg(id=2, channel_name="alpha", message="b2")),
        ("2024-09-03", "beta", "2024-09-03 01:00:00", 0, msg(id=1, channel_name="beta", message="c")),
    ])
    acc = lake.accepted_lines(ls)
    by_id = {r.id: (r.channel_name, r.text) for r in upsert.upsert_by_id(existing, acc, load_time()).select(
        "id", "channel_name", F.variant_get("message", "$.message", "string").alias("text")).collect()}
    assert by_id == {1: ("alpha", "c"), 2: ("alpha", "b2")}
    by_key = {(r.channel_name, r.id): r.text for r in upsert.upsert_by_channel(existing, acc, load_time()).select(
        "channel_name", "id", F.variant_get("message", "$.message", "string").alias("text")).collect()}
    assert by_key == {("alpha", 1): "a", ("beta", 1): "c", ("alpha", 2): "b2"}


def test_existing_rows_come_first_and_keep_their_stamp(spark):
    existing = spark.createDataFrame(
        [(1, "alpha", msg(id=1, message="old"), dt.datetime(2024, 1, 1)),
         (5, "gamma", msg(id=5, message="keep"), dt.datetime(2024, 1, 2))],
        "id bigint, channel_name string, message string, scraped_at timestamp_ntz")
    ls = lines(spark, [("2024-09-02", "beta", "2024-09-02 01:00:00", 0, msg(id=1, channel_name="beta", message="new"))])
    out = {r.id: r for r in upsert.upsert_by_id(existing, lake.accepted_lines(ls), load_time()).collect()}
    assert out[1].channel_name == "alpha" and out[1].scraped_at == dt.datetime(2025, 2, 1)
    assert out[5].scraped_at == dt.datetime(2024, 1, 2)


def test_reloading_the_same_lines_changes_only_the_stamp(spark):
    ls = lines(spark, [("2024-09-02", "a", "2024-09-02 01:00:00", 0, msg(id=1, channel_name="a", message="x"))])
    empty = spark.createDataFrame([], "id bigint, channel_name string, message string, scraped_at timestamp_ntz")
    first = upsert.upsert_by_id(empty, lake.accepted_lines(ls), load_time())
    again = upsert.upsert_by_id(first, lake.accepted_lines(ls), load_time("2025-03-01 00:00:00"))
    a = first.select("id", "channel_name", F.to_json("message")).collect()
    b = again.select("id", "channel_name", F.to_json("message")).collect()
    assert a == b
    assert again.first().scraped_at == dt.datetime(2025, 3, 1)


def test_array_files_all_or_nothing(spark):
    good = '[\n  {"id": 1, "channel_name": "a"},\n  {"id": 2, "channel_name": "a"}\n]'
    files = table(spark, "lake_files", [
        ("data/raw/telegram_messages/d/array.json", good),
        ("data/raw/telegram_messages/d/object.json", '{"id": 3, "channel_name": "a"}'),
        ("data/raw/telegram_messages/d/none.json", "[]"),
        ("data/raw/telegram_messages/d/no_id.json", '[{"id": 4}, {"channel_name": "a"}]'),
        ("data/raw/telegram_messages/d/cut.json", '[{"id": 5'),
        ("data/raw/telegram_messages/d/zero.json", ""),
        ("data/raw/telegram_messages/d/scalar.json", "[5]"),
        ("data/raw/telegram_messages/top.json", '{"id": 6}'),
        ("data/raw/telegram_messages/d/deep/x.json", '{"id": 7}'),
        ("data/raw/telegram_messages/d/x.txt", '{"id": 8}'),
        ("data/raw/telegram_messages/d/X.JSON", '{"id": 9}'),
    ])
    rows = lake.explode_array_files(files)
    accepted = sorted(r.id for r in rows.where(~F.col("file_bad")).collect())
    assert accepted == [1, 2, 3]
    bad = {r.path.rsplit("/", 1)[1] for r in rows.where(F.col("file_bad")).select("path").distinct().collect()}
    assert bad == {"no_id.json", "cut.json", "zero.json", "scalar.json"}
