"""Price dispersion, new products, confidence profile and repost pairs against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chanlake.functions.calendar import week_start
from chanlake.operators.near_duplicates import repost_pairs
from chanlake.plans import products


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_price_dispersion_brute_force(spark, tables):
    lines = products._priced(spark, tables).select(
        "product", "channel_name", F.to_date("message_date").alias("day"), "price").collect()
    per = defaultdict(lambda: defaultdict(list))
    for r in lines:
        per[(r.product, r.day)][r.channel_name].append(r.price)
    want = {}
    for key, chans in per.items():
        lows = sorted((min(ps), ch) for ch, ps in chans.items())
        runner = lows[1][0] if len(lows) > 1 else None
        lo, hi = lows[0][0], lows[-1][0]
        want[key] = (len(chans), sum(len(ps) for ps in chans.values()), float(lo), float(hi), float(hi - lo),
                     lows[0][1], None if runner is None else float(runner),
                     None if runner is None else lo < runner)
    got = {}
    for r in products.product_price_dispersion_daily(spark, tables).collect():
        got[(r.product, r.day)] = (r.n_channels, r.n_prices, float(r.min_price), float(r.max_price),
                                   float(r.price_spread), r.cheapest_channel,
                                   None if r.runner_up_price is None else float(r.runner_up_price), r.undercut)
    assert got == want


def test_channel_new_products_brute_force(spark, tables):
    first = products.product_first_seen(spark, tables).select(
        "channel_name", "product", week_start(F.col("first_date")).alias("wk")).collect()
    weekly = defaultdict(list)
    for r in first:
        weekly[(r.channel_name, r.wk)].append(r.product)
    want, seen = {}, defaultdict(int)
    for (ch, wk) in sorted(weekly, key=lambda k: (str(k[0]), k[1])):
        seen[ch] += len(weekly[(ch, wk)])
        want[(ch, wk)] = (len(weekly[(ch, wk)]), sorted(weekly[(ch, wk)]), seen[ch])
    got = {(r.channel_name, r.week_start): (r.n_new_products, r.new_products, r.n_products_to_date)
           for r in products.channel_new_products(spark, tables).collect()}
    assert got == want


SCHEMA = "group_id string, channel_name string, message_id bigint, message_date timestamp_ntz"


def test_repost_pairs_brute_force(spark):
    t = dt.datetime(2024, 5, 1, 8, 0)
    h = dt.timedelta(hours=1)
    rows = [
        # a: x first; y twice (its first post counts), z later
        ("a", "x", 1, t), ("a", "y", 2, t + 3 * h), ("a", "y", 3, t + h), ("a", "z", 4, t + 10 * h),
        # b: y first; x reposts; an undated message is left out
        ("b", "y", 5, t), ("b", "x", 6, t + 2 * h), ("b", "z", 7, None),
        # c: same instant in two channels, the smaller id is first
        ("c", "z", 9, t), ("c", "x", 8, t),
        # d: one channel only, no pair
        ("d", "x", 10, t), ("d", "x", 11, t + h),
        # e: a NULL channel is a channel of its own
        ("e", None, 12, t), ("e", "x", 13, t + 5 * h),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    firsts = {}
    for g, ch, mid, d in rows:
        if d is None:
            continue
        k = (g, ch)
        firsts[k] = min(firsts.get(k, (d, mid)), (d, mid))
    by_group = defaultdict(list)
    for (g, ch), f in firsts.items():
        by_group[g].append((f[0], f[1], ch))
    lags = defaultdict(list)
    for g, members in by_group.items():
        od, _, oc = min(members, key=lambda m: (m[0], m[1]))
        for d, _, ch in members:
            if ch != oc:
                lags[(oc, ch)].append((d - od).total_seconds() / 3600)
    want = {k: (len(v), min(v), sum(v) / len(v), max(v)) for k, v in lags.items()}
    got = {(r.first_channel, r.repost_channel): (r.n_groups, r.min_lag_hours, r.avg_lag_hours, r.max_lag_hours)
           for r in repost_pairs(df).collect()}
    assert got == want
    assert got[("x", "y")] == (1, 1.0, 1.0, 1.0) and got[("x", "z")][0] == 2 and got[(None, "x")][0] == 1
