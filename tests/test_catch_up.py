"""Catching up date by date against the same rules applied to plain Python rows.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from chanlake.plans import catch_up
from chanlake.plans.catch_up import catch_up_runs
from chanlake.sources import store
from chanlake.sources.versions import VersionedTable
from tests.helpers import msg, write_tables


def _tables(draw: random.Random) -> dict[str, list[tuple]]:
    def text(i: int, scrape: int = 0) -> str:
        day = draw.randrange(1, 8 + 4 * scrape)
        return msg(id=i, channel_name="a", date=f"2024-08-{day:02}T10:00:00+00:00", message=draw.choice(["x", "y", None]))

    lines = [(dt.date(2024, 9, day), channel, dt.datetime(2024, 9, day, 8), pos, text(draw.randrange(30), day))
             for day in (3, 1, 2, 5) for channel in ("a", "b") for pos in range(4)]
    lines += [lines[0], (dt.date(2024, 9, 2), "a", dt.datetime(2024, 9, 2, 8), 9, msg(message="no id")),
              (dt.date(2024, 9, 4), "a", dt.datetime(2024, 9, 4, 8), 0, "[]")]
    return {"raw_messages": [(i, "a", text(i), dt.datetime(2024, 8, 1)) for i in range(20, 26)], "lake_messages": lines}


def expected(tables: dict[str, list[tuple]]) -> list[tuple]:
    raw = {r[0]: json.loads(r[2]) for r in tables["raw_messages"]}

    def model() -> dict[int, str]:
        return {i: m["date"] for i, m in raw.items() if m["message"] is not None}

    fact, found = model(), []
    for date in sorted({r[0] for r in tables["lake_messages"]}):
        lines = sorted(r for r in tables["lake_messages"] if r[0] == date)
        bad = {r[:3] for r in lines if "id" not in json.loads(r[4])}
        for row in lines:
            if row[:3] not in bad:
                raw[json.loads(row[4])["id"]] = json.loads(row[4])
        newest = max(fact.values(), default="")
        new = {i: d for i, d in model().items() if d > newest}
        fact |= new
        found.append((date, len(lines), sum(r[:3] in bad for r in lines), len(raw), len(new), len(fact), len(model().keys() - fact.keys())))
    return found


def test_each_date_is_a_run_and_a_stopped_catch_up_goes_on(spark, workdir, monkeypatch):
    tables = _tables(random.Random(5))
    first = {**tables, "lake_messages": [r for r in tables["lake_messages"] if r[0].day < 3]}
    data, early, root = write_tables(spark, workdir / "all", tables), write_tables(spark, workdir / "first", first), str(workdir / "warehouse")
    merge = catch_up.I.merge_by_key

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(catch_up.I, "merge_by_key", stop)
    with pytest.raises(OSError):
        catch_up_runs(spark, early, root)  # the raw table holds the new lines, the fact does not
    monkeypatch.setattr(catch_up.I, "merge_by_key", merge)
    rows = sorted(map(tuple, catch_up_runs(spark, data, root).collect()))
    assert rows == expected(tables) and any(r[4] for r in rows) and any(r[6] for r in rows)
    assert VersionedTable(spark, f"{root}/raw_messages").read().count() == rows[-1][3]
    assert VersionedTable(spark, f"{root}/fct_messages").read().count() == rows[-1][5]

    monkeypatch.setattr(catch_up, "_work_out", None)  # nothing is left to run
    assert sorted(map(tuple, catch_up_runs(spark, data, root).collect())) == rows
    assert store.read(spark, f"{root}/dim_channels").count() == 1


def test_an_empty_warehouse_takes_the_first_date_whole(spark, workdir):
    lines = [r for r in _tables(random.Random(6))["lake_messages"] if r[0].day < 4]
    data = write_tables(spark, workdir, {"lake_messages": lines})
    assert sorted(map(tuple, catch_up_runs(spark, data).collect())) == expected({"raw_messages": [], "lake_messages": lines})


def test_an_empty_lake_gives_no_runs(spark, workdir):
    assert catch_up_runs(spark, write_tables(spark, workdir, {})).count() == 0
