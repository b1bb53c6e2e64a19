"""Missing id ranges, the fate of landed messages, current offers and the price index.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from chanlake.plans.products import medicine_price_index, where_to_buy
from tests.helpers import msg, write_tables

LEXICON = [("aspirin", "Aspirin")]


def line(channel: str, pos: int, i: int | str, text: str | None = "hello", day: str = "2024-09-02", scrape: int = 2) -> tuple:
    payload = msg(id=i, channel_name=channel, date="absent" if day == "absent" else f"{day}T10:00:00+00:00", message=text)
    return dt.date(2024, 10, scrape), channel, dt.datetime(2024, 10, scrape, 8), pos, payload


def broken(channel: str, scrape: int) -> tuple:
    return dt.date(2024, 10, scrape), channel, dt.datetime(2024, 10, scrape, 8), 99, "{"


def test_offers_show_the_latest_price_and_leave_out_sold_out_channels(spark, workdir):
    data = write_tables(spark, workdir, {"product_lexicon": LEXICON, "lake_messages": [
        line("a", 0, 1, "aspirin 10 birr in stock"), line("a", 1, 2, "aspirin 12 birr", "2024-09-03"),
        line("b", 0, 3, "aspirin 12 birr"), line("c", 0, 4, "aspirin 5 birr"),
        line("c", 1, 5, "aspirin sold out", "2024-09-03"), line("d", 0, 6, "aspirin available"),
        line("e", 0, 7, "aspirin 20 birr")]})
    second, third = dt.datetime(2024, 9, 2, 10), dt.datetime(2024, 9, 3, 10)
    assert {tuple(r) for r in where_to_buy(spark, data).collect()} == {
        ("Aspirin", "a", 1, Decimal("12.00"), third, "in_stock"), ("Aspirin", "b", 1, Decimal("12.00"), second, None),
        ("Aspirin", "e", 3, Decimal("20.00"), second, None)}


def test_price_index_chains_like_with_like(spark, workdir):
    data = write_tables(spark, workdir, {"product_lexicon": LEXICON, "lake_messages": [
        line("a", 0, 1, "aspirin 10 birr", "2024-09-02"), line("b", 0, 2, "aspirin 100 birr", "2024-09-08"),
        line("a", 1, 3, "aspirin 15 birr\naspirin 25 birr", "2024-09-09"), line("b", 1, 4, "aspirin 800 birr", "2024-09-10"),
        line("c", 0, 5, "aspirin 3 birr", "2024-09-11"), line("a", 2, 6, "aspirin 0 birr", "2024-09-16"),
        line("a", 3, 7, "aspirin 40 birr", "2024-09-23"), line("a", 4, 8, "aspirin 20 birr", "2024-09-30")]})
    rows = sorted(medicine_price_index(spark, data).collect())
    assert [(r.week_start.isoformat(), r.n_series) for r in rows] == [
        ("2024-09-02", 0), ("2024-09-09", 2), ("2024-09-16", 0), ("2024-09-23", 0), ("2024-09-30", 1)]
    assert [r.price_index for r in rows] == pytest.approx([100, 400, 400, 400, 200])
