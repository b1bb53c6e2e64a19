"""Pruning the lake drops repeats only, and loads give the same afterwards.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chanlake.operators import upsert
from chanlake.plans.landing import prune_lake
from chanlake.sources import lake, lake_writer, store
from tests.helpers import msg, table


def _line(day: int, channel: str, payload: str, pos: int = 0, hour: int = 8) -> tuple:
    return dt.date(2024, 10, day), channel, dt.datetime(2024, 10, day, hour), pos, payload


def _usable(payload: str) -> bool:
    value = json.loads(payload)
    return isinstance(value, dict) and (isinstance(value.get("id"), int) or str(value.get("id")).isdigit())


def expected_lines(lines: list[tuple]) -> Counter:
    """The lines that stay, by definition."""
    rejected = {r[:3] for r in lines if not _usable(r[4])}
    stay = Counter(r for r in lines if r[:3] in rejected)
    before, last = {}, {}
    for row in sorted({r for r in lines if r[:3] not in rejected}):
        value = json.loads(row[4])
        message = row[1], int(value["id"])
        if before.get(message) != value:
            stay[row] = 1
        before[message] = value
        last[message[1]] = row
    stay.update({row: 1 for row in last.values() if row not in stay})
    return stay


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _loaded(spark, lines) -> set:
    load_time = F.lit("2025-01-01").cast("timestamp_ntz")
    raw = upsert.upsert_by_id(table(spark, "raw_messages", []), lake.accepted_lines(lines), load_time)
    return {tuple(r) for r in raw.withColumn("message", F.to_json("message")).collect()}


def test_repeats_go_and_loads_stay_the_same(spark, workdir):
    draw = random.Random(4)
    lines = [_line(day, channel, draw.choice([msg(id=i, message=text), msg(message=text, id=i), msg(id=str(i), message=text)]), pos)
             for day in range(1, 8) for channel in ("a", "b", "c d/é") for pos in range(8)
             for i, text in [(draw.randrange(12), draw.choice(["x", "x", "y", None]))]]
    lines += draw.sample(lines, 30) + [_line(3, "a", msg(message="no id"), 9), _line(5, "b", "[1]", 9)]
    root = str(workdir / "lake")
    lake_writer.write_lines(table(spark, "lake_messages", lines), root)
    loaded = _loaded(spark, lake_writer.read_lines(spark, root))
    pruned = prune_lake(spark, root)
    assert _rows(pruned) == expected_lines(lines) and pruned.count() < len(lines)
    assert _loaded(spark, pruned) == loaded
    files = sorted(glob.glob(f"{root}/scrape_date=*/*/*.json"))
    assert _rows(prune_lake(spark, root)) == expected_lines(lines)
    assert sorted(glob.glob(f"{root}/scrape_date=*/*/*.json")) == files


def test_only_dates_that_lose_lines_are_rewritten_and_a_stopped_run_can_be_repeated(spark, workdir, monkeypatch):
    lines = [_line(day, "a", msg(id=i, message="same")) for day, i in ((1, 1), (2, 1), (3, 1), (4, 1), (5, 2))]
    root = str(workdir / "lake")
    lake_writer.write_lines(table(spark, "lake_messages", lines), root)
    untouched = [glob.glob(f"{root}/scrape_date=2024-10-0{day}/*/*.json") for day in (1, 4, 5)]
    swap, done = lake_writer.swap, []

    def stop_at_second(*folders):
        if done:
            raise OSError("stopped")
        done.append(folders)
        swap(*folders)

    monkeypatch.setattr(lake_writer, "swap", stop_at_second)
    with pytest.raises(OSError):
        prune_lake(spark, root)
    assert lake_writer.read_lines(spark, root).count() == 4
    monkeypatch.setattr(lake_writer, "swap", swap)
    assert _rows(prune_lake(spark, root)) == Counter([lines[0], lines[3], lines[4]])
    assert [glob.glob(f"{root}/scrape_date=2024-10-0{day}/*/*.json") for day in (1, 4, 5)] == untouched


def test_an_empty_lake_stays_empty(spark, workdir):
    (workdir / "lake").mkdir()
    assert prune_lake(spark, str(workdir / "lake")).count() == 0


def test_payloads_are_not_moved_to_find_repeats(spark, workdir, monkeypatch):
    """Only exact copies, which share a position, are kept by their text."""
    lines = [_line(day, "a", msg(id=i, message="same"), i) for day in (1, 2, 3) for i in range(130)]
    lines += [_line(4, "a", msg(id=1, message=text)) for text in ("y", "x", "x")] + [_line(5, "a", "[1]")] * 2
    root, written, kept = str(workdir / "lake"), store.written, []

    def watched(spark, df, name):
        kept.append(written(spark, df, name))
        return kept[-1]

    monkeypatch.setattr(store, "written", watched)
    lake_writer.write_lines(table(spark, "lake_messages", lines), root)
    assert _rows(prune_lake(spark, root)) == expected_lines(lines)
    texts = {r.text for df in kept if "text" in df.columns for r in df.select("text").collect()}
    assert texts == {"", msg(id=1, message="x")} and all("payload" not in df.columns for df in kept)
