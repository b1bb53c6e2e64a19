"""The warehouse keyed by channel and id, names missing from the lexicon, message versions and photo links.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from chanlake.operators.snapshots import as_of
from chanlake.plans.lexicon_gaps import unlisted_products
from chanlake.plans.photo_repair import repair_photo_links
from chanlake.plans.rekey import rekey_warehouse
from chanlake.plans.snapshots import snapshot_messages, take_in
from chanlake.sources import store
from tests.helpers import msg, table, write_tables

DAY = "2024-09-02T10:00:00+00:00"

def line(channel: str, i: int | str, text: str | None = "hello", scrape: int = 2, pos: int = 0, **fields) -> tuple:
    payload = msg(id=i, channel_name=fields.pop("named", channel), date=fields.pop("date", DAY), message=text, **fields)
    return dt.date(2024, 10, scrape), channel, dt.datetime(2024, 10, scrape, 8), pos, payload

def raw(i: int, column: str | None, text: str, named: str | None = "absent") -> tuple:
    return i, column, msg(id=i, channel_name=named, date=DAY, message=text), dt.datetime(2024, 9, 30)

def test_rekeying_brings_back_messages_whose_id_another_channel_took(spark, workdir):
    data = write_tables(spark, workdir, {
        "raw_messages": [raw(1, "a", "of b", "b"), raw(2, "a", "of a"), raw(3, None, "of nobody", None), raw(4, "c", "old", "c")],
        "lake_messages": [line("a", 1, "of a"), line("a", 1, "of a"), line("b", "2", "of b", pos=1), line("c", 4, "new"),
                          line("c", 5, None), line("c", 6, date=None), line("d", 7, scrape=3), line("d", None, scrape=3)]})
    root = str(workdir / "warehouse")
    rekey_warehouse(spark, data, root)
    rows = rekey_warehouse(spark, data, root).collect()
    names = {r.channel_id: r.channel_name for r in store.read(spark, f"{root}/dim_channels").collect()}
    assert sorted((names[r.channel_id], r.message_id, r.message_text) for r in rows) == [
        ("a", 1, "of a"), ("a", 2, "of a"), ("b", 1, "of b"), ("b", 2, "of b"), ("c", 4, "new")]

def test_unlisted_names_leave_out_parts_of_longer_ones_and_listed_lines(spark, workdir):
    lines = [line("a", 1, "Cough Syrup 120 birr"), line("b", 1, "COUGH syrup - 5mg 90 ETB\nzinc"), line("a", 2, "zinc cream 10 birr\nzinc 7 birr"),
             line("a", 3, "aspirin plus 10 birr"), line("a", 4, "syrup 3 ብር"), line("c", 5, "one two three four 8 birr")]
    data = write_tables(spark, workdir, {"product_lexicon": [("Aspirin", "Aspirin")], "lake_messages": lines})
    assert sorted(map(tuple, unlisted_products(spark, data).collect())) == [
        ("cough syrup", 2, 2), ("one two three", 1, 1), ("syrup", 3, 2), ("two three four", 1, 1), ("zinc cream", 1, 1)]
    more = [("aspirin", "Aspirin"), ("cough syrup", "Cough syrup"), ("zinc", "Zinc"), ("two", "Two")]
    data = write_tables(spark, workdir, {"product_lexicon": more, "lake_messages": lines})
    assert list(map(tuple, unlisted_products(spark, data).collect())) == [("syrup", 1, 1)]

def expected_versions(lines: list[tuple]) -> set[tuple]:
    """Versions by definition, message by message."""
    messages: dict[tuple, dict] = {}
    for scrape, channel, landed, pos, payload in lines:
        seen = messages.setdefault((channel, int(json.loads(payload)["id"])), {})
        seen[landed] = max(seen.get(landed, (dt.date.min, 0, "")), (scrape, pos, payload))
    found = set()
    for key, seen in messages.items():
        runs = []
        for landed in sorted(seen):
            p = json.loads(seen[landed][2])
            state = p["message"], "Photo" in (p.get("media") or {}).get("_", "")
            if not runs or runs[-1][1] != state:
                runs.append((landed, state))
        ends = [start for start, _ in runs[1:]] + [None]
        found |= {(*key, start, end, *state) for (start, state), end in zip(runs, ends)}
    return found

def test_versions_do_not_depend_on_the_order_of_scrapes(spark, workdir):
    draw = random.Random(1)
    lines = [(dt.date(2024, 10, scrape), channel, dt.datetime(2024, 10, draw.choice([scrape, 9]), 8), pos,
              msg(id=draw.choice([i, str(i)]), message=draw.choice([None, "", "x", "y"]), views=draw.randrange(9),
                  media=draw.choice([None, {"_": "MessageMediaPhoto"}])))
             for scrape in range(1, 5) for channel in "abcd" for pos, i in enumerate([1, 2, 2, 20_001])]
    scrapes = [*range(1, 5), 3]
    draw.shuffle(scrapes)
    for scrape in scrapes:
        got = take_in(spark, table(spark, "lake_messages", [r for r in lines if r[0].day == scrape]), str(workdir / "t"))
    columns = ["channel_name", "message_id", "valid_from", "valid_to", "message_text", "has_image"]
    rows = list(map(tuple, got.select(*columns).collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected_versions(lines)

def test_versions_ignore_rejected_batches_and_can_be_read_as_of_a_time(spark, workdir):
    data = write_tables(spark, workdir, {"lake_messages": [
        line("a", 1, "old"), line("a", 1, "old", scrape=3, views=7), line("a", 1, "new", scrape=4, date="yesterday"),
        line("a", 1, "broken", scrape=5), line("a", "x", scrape=5, pos=1)]})
    versions = snapshot_messages(spark, data)
    second, fourth = dt.datetime(2024, 10, 2, 8), dt.datetime(2024, 10, 4, 8)
    assert sorted(map(tuple, versions.collect())) == [
        ("a", 1, second, fourth, "old", dt.datetime(2024, 9, 2, 10), False), ("a", 1, fourth, None, "new", None, False)]
    at = lambda time: [r.message_text for r in as_of(versions, F.lit(time).cast("timestamp_ntz")).collect()]
    assert (at("2024-10-01"), at("2024-10-04 07:59:59"), at("2024-10-04 08:00:00")) == ([], ["old"], ["new"])

def test_photo_links_are_repaired_once_from_the_latest_usable_photo(spark, workdir):
    def photo(i, path, **fields):
        return line("Shop", i, None, media={"_": "MessageMediaPhoto"}, image_path=path, **fields)

    def file(path, size=3):
        return path, dt.datetime(2024, 10, 1), size, b"x" * size

    data = write_tables(spark, workdir, {
        "lake_messages": [photo(1, "p/2024-10-01/Shop/1.jpg"), photo(2, "p/2024-10-01/Shop/2.jpg"), photo(3, None), photo(4, None),
                          photo(5, None, named="other"), line("Shop", 6)],
        "image_files": [file("p/2024-10-01/Shop/1.jpg"), file("p/2024-10-02/Shop/1.jpg"), file("p/2024-10-01/Shop/2.jpg", 0),
                        file("p/2024-10-01/shop/2.jpg"), file("p/2024-10-03/SHOP/2.jpg"), file("q/2024-10-03/SHOP/2.jpg"),
                        file("p/2024-10-04/Shop/2.jpg", 0), file("p/2024-10-01/Else/3.jpg"), file("p/2024-10-01/Shop/4.jpg.part"),
                        file("p/2024-10-01/Other/5.jpg")]})
    root = str(workdir / "warehouse")
    first = {r.message_id: tuple(r)[1:] for r in repair_photo_links(spark, data, root).collect()}
    assert first == {
        1: ("p/2024-10-01/Shop/1.jpg", "p/2024-10-01/Shop/1.jpg", "kept"), 2: ("p/2024-10-01/Shop/2.jpg", "q/2024-10-03/SHOP/2.jpg", "repaired"),
        3: (None, None, "lost"), 4: (None, None, "lost"), 5: (None, "p/2024-10-01/Other/5.jpg", "repaired")}
    assert {r.message_id for r in store.read(spark, f"{root}/lost_photos").collect()} == {3, 4}
    again = {r.message_id: tuple(r)[1:] for r in repair_photo_links(spark, data, root).collect()}
    assert again == {i: (new, new, "lost" if new is None else "kept") for i, (_, new, _) in first.items()}

def test_empty_tables_give_empty_results(spark, workdir):
    data = write_tables(spark, workdir, {})
    for job in (rekey_warehouse, unlisted_products, snapshot_messages, repair_photo_links):
        assert job(spark, data).count() == 0
