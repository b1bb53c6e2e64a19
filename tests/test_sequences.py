"""Parallel consecutive-row operators and history ranking against brute force."""

from __future__ import annotations

import datetime as dt
import random
from chanlake.operators.sequences import longest_gaps, longest_runs, value_changes
from chanlake.operators.threads import resolve_roots


def test_longest_gap_across_and_within_days(spark):
    t = dt.datetime
    rows = [("a", t(2024, 1, 1, 0, 0), 1), ("a", t(2024, 1, 1, 23, 0), 2), ("a", t(2024, 1, 3, 0, 0, 0, 500000), 3),
            ("a", t(2024, 1, 4, 1, 0, 0, 500000), 4), ("b", t(2024, 1, 1), 1)]
    df = spark.createDataFrame(rows, "ch string, ts timestamp_ntz, id bigint")
    got = {r.ch: (r.gap_seconds, r.gap_start, r.gap_end) for r in longest_gaps(df, "ch", "ts", "id").collect()}
    assert got["a"] == (90000, t(2024, 1, 1, 23, 0), t(2024, 1, 3, 0, 0, 0, 500000))
    assert got["b"] == (None, None, None)


def test_value_changes_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [("p", "c", base + dt.timedelta(hours=rnd.randrange(0, 24 * 10)), i, rnd.choice([1, 2]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "product string, ch string, ts timestamp_ntz, id bigint, v int")
    got = sorted((r.id, r.old_value, r.v) for r in
                 value_changes(df, ["product", "ch"], ["ts", "id"], "v", "ts").collect())
    ordered = sorted(rows, key=lambda r: (r[2], r[3]))
    want = sorted((b[3], a[4], b[4]) for a, b in zip(ordered, ordered[1:]) if a[4] != b[4])
    assert got == want


def test_reply_roots_with_chains_and_cycles(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 3, 10: 12, 11: 10, 12: 11, 13: 12, 14: 13, 20: None, 21: 99}
    rows = [("g", n, p if p in parent else None) for n, p in parent.items()]
    df = spark.createDataFrame(rows, "g string, node bigint, parent bigint")
    got = {r.node: (r.root, r.depth) for r in resolve_roots(df).collect()}

    def brute(n):
        path = [n]
        while True:
            p = parent.get(path[-1])
            if p is None or p not in parent:
                return path[-1], len(path) - 1
            if p in path:
                root = min(path[path.index(p):])
                return root, path.index(root)
            path.append(p)

    for n in parent:
        assert got[n] == brute(n), n
    assert got[4] == (1, 3) and got[20] == (20, 0) and got[21] == (21, 0)
    assert got[10] == (10, 0) and got[11] == (10, 1) and got[12] == (10, 2)
    assert got[13] == (10, 3) and got[14] == (10, 4)


def _brute_runs(flags):
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


def test_longest_runs_brute_force(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for g in ("a", "b", "c", "d"):
        p_true = {"a": 0.5, "b": 0.9, "c": 0.0, "d": 1.0}[g]
        n = 400 if g in "ab" else 30
        for i in range(n):
            # several rows per day, some days empty, whole flagged days in runs
            ts = t0 + dt.timedelta(hours=rnd.randrange(0, 24 * 40))
            flag = rnd.random() < p_true
            rows.append((g, ts, i, None if (g == "a" and i % 37 == 0) else flag))
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, id bigint, f boolean")
    got = {r.g: (r.longest_run, r.n_flagged) for r in longest_runs(df, ["g"], ["ts", "id"], "f", "ts").collect()}
    for g in ("a", "b", "c", "d"):
        seq = [bool(f) for gg, ts, i, f in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))]
        assert got[g] == (_brute_runs(seq), sum(seq)), g
