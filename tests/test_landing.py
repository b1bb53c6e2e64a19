"""Lake compaction keeps every line of the date and leaves other dates alone."""

from __future__ import annotations

import datetime as dt
import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chanlake.plans.landing import backfill_archive, compact_lake, land_archive_to_lake, migrate_array_files
from chanlake.sources import lake_writer, store
from chanlake.sources.versions import VersionedTable
from tests.helpers import msg, write_tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_compact_date_keeps_lines_and_reduces_files(spark, workdir):
    rows = []
    for i in range(60):
        ch = "hot" if i % 3 else f"c{i % 5}"
        rows.append(("2024-09-02", ch, f"2024-09-02 0{i % 10}:00:00.123456", i % 7,
                     msg(id=i, channel_name=ch, message=f"line {i}\n  spaced ")))
    rows.append(rows[0])  # a repeated line must stay repeated
    rows.append(("2024-09-02", "hot", "2024-09-02 05:00:00", 1, msg(id=None, message=None)))
    rows.append(("2024-09-03", "c1", "2024-09-03 01:00:00", 0, msg(id=99, message="other day")))
    lines = (spark.createDataFrame(rows, "d string, channel_name string, ts string, pos int, payload string")
             .select(F.to_date("d").alias("scrape_date"), "channel_name",
                     F.col("ts").cast("timestamp_ntz").alias("landed_at"), "pos", "payload"))
    root = str(workdir / "lake")
    lake_writer.write_lines(lines.repartition(6), root)
    before_files = glob.glob(f"{root}/scrape_date=2024-09-02/*/*.json")
    other_before = sorted(glob.glob(f"{root}/scrape_date=2024-09-03/*/*.json"))
    assert len(before_files) > 1

    n = lake_writer.compact_date(spark, root, "2024-09-02")

    after_files = glob.glob(f"{root}/scrape_date=2024-09-02/*/*.json")
    assert n == len(after_files) == len({r[1] for r in rows if r[0] == "2024-09-02"})
    assert sorted(glob.glob(f"{root}/scrape_date=2024-09-03/*/*.json")) == other_before
    back = lake_writer.read_lines(spark, root)
    assert _rows(back) == _rows(lines)


def test_only_folders_with_several_small_files_are_rewritten(spark, workdir):
    root = str(workdir / "lake")

    def load(channels, number):
        lines = spark.createDataFrame([(dt.date(2024, 9, 2), c, dt.datetime(2024, 9, 2, number), i, f"{c} {i}") for c in channels for i in range(50)],
                                      "scrape_date date, channel_name string, landed_at timestamp_ntz, pos int, payload string")
        lake_writer.write_lines(lines, root)

    load(["one file", "a%b/c", "ሱቅ"], 1)
    for number in (2, 3):
        load(["a%b/c", "ሱቅ"], number)
    before, files = _rows(lake_writer.read_lines(spark, root)), set(glob.glob(f"{root}/scrape_date=2024-09-02/*/*.json"))
    assert len(files) == 7
    out = compact_lake(spark, root)
    after = set(glob.glob(f"{root}/scrape_date=2024-09-02/*/*.json"))
    assert len(after) == 3 and [f for f in after & files if "one file" in f] == list(after & files) and len(after & files) == 1
    assert _rows(out) == _rows(lake_writer.read_lines(spark, root)) == before
    assert lake_writer.compact_date(spark, root, "2024-09-02") == 3 and set(glob.glob(f"{root}/scrape_date=2024-09-02/*/*.json")) == after
    # files as large as the target stay apart
    load(["one file"], 4)
    assert lake_writer.compact_date(spark, root, "2024-09-02", target_file_bytes=1000) == 4


def test_a_failed_swap_leaves_the_old_date_readable(spark, workdir):
    line = [("2024-09-02", "c", "2024-09-02 01:00:00", 0, "{}")]
    lines = spark.createDataFrame(line, "d string, channel_name string, ts string, pos int, payload string").select(
        F.to_date("d").alias("scrape_date"), "channel_name", F.col("ts").cast("timestamp_ntz").alias("landed_at"), "pos", "payload")
    root = str(workdir / "lake")
    lake_writer.write_lines(lines, root)
    fs, old = store._fs_path(spark, f"{root}/scrape_date=2024-09-02")
    missing, aside = (store._fs_path(spark, f"{root}/_{name}")[1] for name in ("missing", "aside"))
    with pytest.raises(Exception):
        lake_writer.swap(fs, old, missing, aside)
    assert _rows(lake_writer.read_lines(spark, root)) == _rows(lines)


def test_landed_archive_keeps_registered_channels_in_their_folders(spark, workdir):
    image = "data/raw/telegram_images/2025-01-06/Shop/7.jpg"
    when = dt.datetime(2025, 1, 6, 9)
    photo = {"_": "MessageMediaPhoto", "photo": {"id": 1}}
    data = write_tables(spark, workdir, {
        "channel_registry": [("Shop", "https://chan.example/shop", when)],
        "image_files": [(image, when, 3, b"abc")],
        "channel_archive": [("https://chan.example/shop", msg(id=7, message=None, media=photo), when),
                            ("https://chan.example/shop", msg(id=8, message="x", media=photo, channel_name="old"), when),
                            ("https://chan.example/shop/", msg(id=9, message="other link"), when)]})
    out = land_archive_to_lake(spark, data, str(workdir / "lake")).select("channel_name", "pos", F.to_json("payload").alias("p")).collect()
    payloads = {json.loads(r["p"])["id"]: json.loads(r["p"]) for r in out}
    assert payloads == {7: {"id": 7, "message": None, "media": photo, "channel_name": "Shop", "image_path": image},
                        8: {"id": 8, "message": "x", "media": photo, "channel_name": "Shop"}}
    assert glob.glob(f"{workdir}/lake/scrape_date=2025-01-06/channel_name=Shop/*.json")


def test_array_files_become_lines_and_unusable_ones_are_set_aside(spark, workdir):
    a, b = {"id": 1, "message": None, "n": 1.5}, {"id": "2", "message": "ሰላም", "channel_name": "other"}
    files = {"2024-09-02/Shop_a_080910.json": json.dumps([a, b, a], indent=2), "2024-09-02/Lone_000000.json": json.dumps(b),
             "2024-09-02/Empty_000001.json": "[]", "2024-09-02/Zero_000002.json": "", "2024-09-02/Cut_000003.json": '[{"id": 1}, {"id"',
             "2024-09-02/NoId_000004.json": json.dumps([a, {"message": "x"}]), "2024-02-30/Day_000005.json": json.dumps([a]),
             "2024-09-02/Time_240000.json": "[]", "2024-09-02/_000006.json": json.dumps([a]), "2024-09-02/plain.json": json.dumps([a]),
             "2024-09-02/deep/Down_000007.json": json.dumps([a]), "2024-09-02/Text_000008.txt": json.dumps([a]), "top_000009.json": json.dumps([a])}
    for name, text in files.items():
        path = workdir / "tree/data/raw/telegram_messages" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    day = dt.date(2024, 9, 2)
    for _ in range(2):  # the second run adds nothing
        out = migrate_array_files(spark, str(workdir / "tree"), str(workdir / "lake"), str(workdir / "quarantine"))
        rows = [(r.scrape_date, r.channel_name, r.landed_at, r.pos, json.loads(r.p)) for r in out.withColumn("p", F.to_json("payload")).collect()]
        at = dt.datetime(2024, 9, 2, 8, 9, 10)
        assert sorted(rows, key=str) == sorted([(day, "Shop_a", at, 0, a), (day, "Shop_a", at, 1, b), (day, "Shop_a", at, 2, a),
                                                (day, "Lone", dt.datetime(2024, 9, 2), 0, b)], key=str)
        aside = {r.path.rsplit("/", 2)[-1]: (r.problem, r.content) for r in spark.read.parquet(str(workdir / "quarantine")).collect()}
        assert {n: p for n, (p, _) in aside.items()} == {"Zero_000002.json": "content", "Cut_000003.json": "content", "NoId_000004.json": "content",
                                                         "Day_000005.json": "path", "Time_240000.json": "path", "_000006.json": "path", "plain.json": "path"}
        assert aside["Cut_000003.json"][1] == files["2024-09-02/Cut_000003.json"]


def test_backfill_loads_an_archive_into_the_running_warehouse(spark, workdir):
    # Made-up messages: the archive edits 1, brings 5 from long ago, repeats 6 in two channels and has rows without a usable id.
    when, later = dt.datetime(2024, 9, 2, 8), dt.datetime(2025, 1, 6, 9)

    def text(i, body, day, **fields):
        return msg(id=i, date=f"2024-08-{day:02}T10:00:00+00:00", message=body, **fields)

    link = "https://chan.example/"
    data = write_tables(spark, workdir / "data", {
        "raw_messages": [(9, "b", text(9, "raw only", 1), when)] + [(i, "b", text(i, "kept", 1), when) for i in range(100, 200)],
        "lake_messages": [(when.date(), "a", when, i, text(i, "landed", 20 + i, channel_name="a")) for i in (1, 2)],
        "channel_registry": [("a", f"{link}a", when), ("b", f"{link}b", when)],
        "channel_archive": [(f"{link}a", text(1, "edited", 21), later), (f"{link}a", text(5, "late", 2), later), (f"{link}b", text(6, "last", 3), later),
                            (f"{link}a", text(6, "first", 3), later), (f"{link}a", text("x", "no id", 3), later), (f"{link}a", "[1]", later),
                            (f"{link}c", text(7, "not registered", 3), later)]})
    root = str(workdir / "warehouse")
    before = None
    for _ in range(2):
        fact = {r.message_id: (r.message_text, r.date_key, r.channel_id) for r in backfill_archive(spark, data, root).collect() if r.message_id < 100}
        assert {i: row[:2] for i, row in fact.items()} == {1: ("edited", 20240821), 2: ("landed", 20240822), 5: ("late", 20240802), 6: ("last", 20240803),
                                                           9: ("raw only", 20240801)}
        assert fact[6][2] == fact[1][2] != fact[9][2]  # the first line of a new id gives its channel
        assert spark.read.parquet(f"{root}/quarantine/archive").count() == 2
        assert lake_writer.read_lines(spark, f"{root}/lake").count() == 4
        assert before is None or before == fact
        before = fact
    assert VersionedTable(spark, f"{root}/raw_messages").read().count() == 105
    changed = {f.split("/")[1] for folders in VersionedTable(spark, f"{root}/raw_messages").folders.values() for f in folders}
    assert len(changed) > 1  # buckets that no archived id falls into keep their first files
