"""Staging, dimensions and fact on hand-written messages with every edge the model has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chanlake.plans.warehouse import model_over
from tests.helpers import msg, raw_frame

PHOTO = {"_": "MessageMediaPhoto", "photo": {"_": "Photo", "id": 1}}
DOC = {"_": "MessageMediaDocument"}
WEB_PHOTO = {"_": "MessageMediaWebPage", "webpage": {"_": "WebPage", "photo": {"_": "Photo"}}}
LOWER_PHOTO = {"_": "photo"}


def edge_rows():
    return [
        (1, "alpha", msg(id=1, date="2024-12-29T10:00:00+00:00", message="Paracetamol 50 birr", media=None)),
        (2, "alpha", msg(id=2, date="2024-12-29T23:59:59+00:00", message="", media=PHOTO,
                         image_path="data/raw/telegram_images/2024-12-30/alpha/2.jpg")),
        (3, "alpha", msg(id=3, date="2024-12-30T00:00:00+00:00")),
        (4, "beta", msg(id=4, date="2024-12-30T08:00:00+00:00", message=None, media=PHOTO)),
        (5, "beta", msg(id=5, date="2025-01-01T01:30:00+03:00", message="መድሃኒት 💊", media=DOC)),
        (6, "beta", msg(id=6, date="2025-01-02 09:00:00+00:00", message="", media=None)),
        (7, "gamma", msg(id=7, date="2025-01-05T00:00:00+00:00", message=None, media=DOC)),
        (8, None, msg(id=8, date="2024-12-30T12:00:00+00:00", message="x")),
        (9, "alpha", msg(id=9, message="y")),
        (10, "alpha", msg(id=10, date="2025-01-02T08:00:00+00:00", message="link", media=WEB_PHOTO)),
        (11, "alpha", msg(id=11, date="2025-01-02T07:00:00+00:00", message=None, media=LOWER_PHOTO)),
    ]


def test_staging_keeps_text_or_photo(spark):
    m = model_over(raw_frame(spark, edge_rows()))
    got = {r.message_id: r for r in m.staging.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 8, 9, 10]
    assert got[2].has_image and got[4].has_image and not got[10].has_image
    assert got[5].message_date == dt.datetime(2025, 1, 1, 1, 30)
    assert got[6].message_date == dt.datetime(2025, 1, 2, 9, 0)
    assert got[9].message_date is None and got[8].channel_name is None
    assert got[2].message_text == "" and got[4].message_text is None


def test_fact_rows_lengths_and_keys(spark):
    m = model_over(raw_frame(spark, edge_rows()))
    fact = {r.message_id: r for r in m.fact.collect()}
    assert sorted(fact) == [1, 2, 4, 5, 6, 10]
    assert {k: fact[k].message_length for k in fact} == {1: 19, 2: 0, 4: None, 5: 7, 6: 0, 10: 4}
    assert {k: fact[k].date_key for k in fact} == {1: 20241229, 2: 20241229, 4: 20241230, 5: 20250101,
                                                   6: 20250102, 10: 20250102}


def test_dim_channels_hash_and_null_row(spark):
    m = model_over(raw_frame(spark, edge_rows()))
    rows = {r.channel_name: r.channel_id for r in m.dim_channels.collect()}
    assert rows == {"alpha": "2c1743a391305fbf367df8e4f069f9f9", "beta": "987bcab01b929eb2c07877b224215c92",
                    None: None}


def test_calendar_names_weeks_and_padding(spark):
    rows = model_over(raw_frame(spark, edge_rows())).dim_dates.orderBy("date_key").collect()
    assert [r.date_key for r in rows] == [20241229, 20241230, 20241231, 20250101, 20250102]
    first, second, fourth = rows[0], rows[1], rows[3]
    assert (first.year, first.month_name, first.day_of_week, first.day_name, first.day_of_year,
            first.week_of_year, first.quarter) == (2024, "December ", 0, "Sunday   ", 364, 52, 4)
    assert (second.year, second.week_of_year, second.day_name) == (2024, 1, "Monday   ")
    assert (fourth.month_name, fourth.day_name, fourth.day_of_year) == ("January  ", "Wednesday", 1)


def test_empty_staging_gives_empty_calendar(spark):
    m = model_over(raw_frame(spark, [(3, "alpha", msg(id=3, date="2024-12-30T00:00:00+00:00"))]))
    assert m.dim_dates.count() == 0 and m.fact.count() == 0


def test_unparsable_date_fails_the_query(spark):
    import pytest

    m = model_over(raw_frame(spark, [(1, "a", msg(id=1, date="yesterday", message="x"))]))
    with pytest.raises(Exception):
        m.staging.select(F.col("message_date")).collect()
