"""A stopped and resumed stream ends with the same raw table as the batch load."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chanlake.operators import upsert
from chanlake.plans.refresh import refresh_fact_merge_late
from chanlake.plans.warehouse import existing_raw
from chanlake.sources import lake
from chanlake.sources.tables import read_table
from chanlake.streaming.ingest import stream_channel_activity, stream_daily_volume, stream_lake_to_raw_into
from chanlake.streaming.marts import stream_fact_refresh, stream_product_mentions, stream_top_products
from tests.helpers import msg, table, write_tables


def _canon(df):
    return sorted((r.id, r.channel_name, r.m) for r in df.select("id", "channel_name", F.to_json("message").alias(
        "m")).collect())


def test_resumed_stream_equals_batch_load(spark, data_root, workdir):
    data = str(data_root / "sf0.001")
    lines = read_table(spark, data, "lake_messages")
    dates = sorted(r[0] for r in lines.select("scrape_date").distinct().collect())
    cut = dates[len(dates) // 2]
    src = Path(workdir) / "arrivals"
    staged = Path(workdir) / "staged"
    first = lines.where(F.col("scrape_date") < cut)
    second = lines.where(F.col("scrape_date") >= cut)
    first.coalesce(1).write.parquet(str(staged / "a"))
    second.coalesce(1).write.parquet(str(staged / "b"))
    src.mkdir()
    for name in ("a",):
        for f in (staged / name).glob("*.parquet"):
            shutil.copy(f, src / f"{name}-{f.name}")
    work = str(Path(workdir) / "stream")
    stream_lake_to_raw_into(spark, data, work, source=str(src))
    for f in (staged / "b").glob("*.parquet"):
        shutil.copy(f, src / f"b-{f.name}")
    rs = stream_lake_to_raw_into(spark, data, work, source=str(src))
    streamed = rs.raw.read()
    batch = upsert.upsert_by_id(existing_raw(spark, data), lake.accepted_lines(lines))
    assert _canon(streamed) == _canon(batch)
    again = stream_lake_to_raw_into(spark, data, work, source=str(src))
    assert _canon(again.raw.read()) == _canon(batch)


def test_stream_daily_volume_matches_batch_count(spark, data_root, workdir):
    data = str(data_root / "sf0.001")
    got = {r.day: (r.n_messages, r.n_lines) for r in stream_daily_volume(spark, data, str(workdir)).collect()}
    from chanlake.functions.payload import message_date_or_null

    a = lake.accepted_lines(read_table(spark, data, "lake_messages")).withColumn(
        "day", F.to_date(message_date_or_null(F.col("v")))).where(F.col("day").isNotNull())
    want = {r.day: (r.n, r.l) for r in a.groupBy("day").agg(
        F.count_distinct("channel_name", "id").alias("n"), F.count(F.lit(1)).alias("l")).collect()}
    assert got == want


# Made-up messages for two arrivals: the second edits, empties and re-dates some of the first.
T1, T2 = dt.datetime(2024, 9, 2, 8), dt.datetime(2024, 9, 5, 8)


def made_up_line(landed, pos, i, text, day=1, **fields):
    return landed.date(), "a", landed, pos, msg(id=i, channel_name="a", date=f"2024-08-0{day}T10:00:00+00:00", message=text, **fields)


ARRIVALS = [
    [made_up_line(T1, 0, 1, "panadol 50 birr"), made_up_line(T1, 1, 2, "plain"), made_up_line(T1, 2, 3, "panadol"), made_up_line(T1, 3, 8, "soon emptied")],
    [made_up_line(T2, 0, 1, "amoxil"), made_up_line(T2, 1, 3, "panadol", 5), made_up_line(T2, 2, 4, "panadol"), made_up_line(T2, 3, 8, None),
     made_up_line(T2, 4, 9, None)],
]
TABLES = {"raw_messages": [(7, "b", msg(id=7, date="2024-07-01T10:00:00+00:00", message="old"), T1),
                           (9, "b", msg(id=9, date="2024-07-02T10:00:00+00:00", message="emptied later"), T1)],
          "product_lexicon": [("panadol", "Panadol"), ("amoxil", "Amoxicillin")]}


def arrive(spark, workdir, number, arrivals=ARRIVALS):
    """Put the lines of one arrival where the streams look for files."""
    source = workdir / "arrivals"
    source.mkdir(exist_ok=True)
    folder = workdir / f"arrival-{number}"
    table(spark, "lake_messages", arrivals[number]).coalesce(1).write.parquet(str(folder))
    for f in folder.glob("*.parquet"):
        shutil.copy(f, source / f"{number}-{f.name}")
    return str(source)


@pytest.mark.parametrize("stop_between", ["raw load and refresh", "arrivals"])
def test_two_arrivals_equal_one_batch(spark, workdir, stop_between):
    data = write_tables(spark, workdir / "data", {**TABLES, "lake_messages": ARRIVALS[0] + ARRIVALS[1]})
    works = {job: str(workdir / job.__name__) for job in (stream_fact_refresh, stream_product_mentions, stream_top_products)}
    source = arrive(spark, workdir, 0)
    for job, work in works.items():
        if stop_between == "arrivals":
            job(spark, data, work=work, source=source)
        else:
            stream_lake_to_raw_into(spark, data, work, source)
    arrive(spark, workdir, 1)
    fact, mentions, top = (job(spark, data, work=work, source=source) for job, work in works.items())

    def plain(df):
        return sorted(map(str, df.withColumn("raw_message_json", F.to_json("raw_message_json")).collect()))

    assert plain(fact) == plain(refresh_fact_merge_late(spark, data))
    assert {r.message_id: r.message_text for r in fact.collect()} == {1: "amoxil", 2: "plain", 3: "panadol", 4: "panadol", 7: "old", 9: "emptied later"}
    assert sorted((r.message_id, r.product) for r in mentions.collect()) == [(1, "Amoxicillin"), (3, "Panadol"), (4, "Panadol")]
    assert sorted(map(tuple, top.collect())) == [(1, "Panadol", 2), (2, "Amoxicillin", 1)]
    again = stream_fact_refresh(spark, data, work=works[stream_fact_refresh], source=source)
    assert plain(again) == plain(fact)


def test_a_bad_lake_batch_split_over_arrivals_counts_nowhere(spark, workdir):
    # The lake batch of T1 turns out bad in the second arrival and gets a good line in the third; that of T2 is good throughout.
    good, bad = made_up_line(T2, 0, 1, "x"), (T1.date(), "a", T1, 9, "{broken")
    arrivals = [[made_up_line(T1, 0, 1, "x"), made_up_line(T1, 1, 2, "x", 2), good, good], [bad, made_up_line(T2, 1, 3, "x", 3)],
                [made_up_line(T1, 2, 5, "x"), made_up_line(T2, 2, 3, "x", 4)]]
    data = write_tables(spark, workdir / "data", {})
    for n in range(3):
        source = arrive(spark, workdir, n, arrivals)
        days = stream_daily_volume(spark, data, str(workdir / "days"), source)
        channels = stream_channel_activity(spark, data, str(workdir / "channels"), source)
        if n == 0:
            assert sorted((r.day.day, r.n_messages, r.n_lines) for r in days.collect()) == [(1, 1, 3), (2, 1, 1)]
            assert [tuple(r) for r in channels.collect()] == [("a", 4, 2, T2)]
    assert sorted((r.day.day, r.n_messages, r.n_lines) for r in days.collect()) == [(1, 1, 2), (3, 1, 1), (4, 1, 1)]
    assert [tuple(r) for r in channels.collect()] == [("a", 8, 2, T2)]
