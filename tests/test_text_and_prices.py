"""Mentions, prices and stock status on hand-written lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chanlake.functions.prices import line_price, line_status
from chanlake.functions.text import normal_form
from chanlake.operators.mentions import mention_lines


def test_prices_and_status(spark):
    rows = [
        ("Paracetamol 500mg 50 birr", Decimal("50.00"), None),
        ("Insulin available, ETB 1,250.50", Decimal("1250.50"), "in_stock"),
        ("Vitamin C ዋጋ 300 ብር", Decimal("300.00"), None),
        ("Insulin not available", None, "out_of_stock"),
        ("Zinc SOLD OUT at 20 Birrs", None, "out_of_stock"),
        ("unavailable today", None, "out_of_stock"),
        ("Ferrolune IN STOCK, etb450", None, "in_stock"),
        ("Ferrolune in stock etb 450", Decimal("450.00"), "in_stock"),
        ("price 12.345 birr", Decimal("345.00"), None),
        ("x5 birr then 7 birr", Decimal("7.00"), None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    got = df.select("line", line_price(F.col("line")).alias("p"), line_status(F.col("line")).alias("s")).collect()
    assert [(r.line, r.p, r.s) for r in got] == rows


def test_normal_form(spark):
    # Made-up texts with a no-break space, a zero-width space and mixed case.
    df = spark.createDataFrame([("  Hello  WORLD​ ",), ("​",)], "t string")
    assert [r[0] for r in df.select(normal_form(F.col("t"))).collect()] == ["hello world", ""]


def test_mentions_consecutive_tokens_and_duplicates(spark):
    fact = spark.createDataFrame([
        ("ch", 1, dt.datetime(2024, 1, 1), "Vitamin  C and ZINC\r\nblood pressure monitor"),
        ("ch", 2, dt.datetime(2024, 1, 2), "vitamin d3 c"),
        ("ch", 3, dt.datetime(2024, 1, 3), ""),
        ("ch", 4, dt.datetime(2024, 1, 4), None),
        ("ch", 5, dt.datetime(2024, 1, 5), "Dermacrème"),
    ], "channel_name string, message_id bigint, message_date timestamp_ntz, message_text string")
    lex = spark.createDataFrame([
        ("vitamin c", "Vitamin C"), ("Vitamin  C", "Vitamin C"), ("zinc", "Zinc"), ("zinc ", "Zinc Syrup"),
        ("blood pressure monitor", "BPM"), ("blood pressure", "BPM"), ("!!", "Nothing"),
        ("Dermacrème", "Cream"),
    ], "term string, product string")
    got = sorted((r.message_id, r.line_no, r.product) for r in mention_lines(fact, lex).collect())
    assert got == [(1, 1, "Vitamin C"), (1, 1, "Zinc"), (1, 1, "Zinc Syrup"), (1, 2, "BPM"), (5, 1, "Cream")]
