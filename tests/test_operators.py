"""Distributed operators against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from latewatch.plans.topic_audits import offset_gaps
from latewatch.plans.warehouse_reports import rolling_mean_by_time


def brute_percentile(values, pct):
    vs = sorted(values)
    rank = math.ceil(pct * len(vs) / 100)
    return vs[max(rank, 1) - 1]


def test_offset_gaps_across_blocks(spark):
    rng = random.Random(7)
    offsets = sorted(rng.sample(range(0, 5000), 600))
    rows = [("t", p, o) for p in (0, 1) for o in offsets] + [("t", 0, offsets[3])]  # one replayed position
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(df, block=64).collect())
    want = sorted(
        ("t", p, a + 1, b - 1, b - a - 1) for p in (0, 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1
    )
    assert got == want


def test_rolling_window_split_by_day_matches_full_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1, 22, 0, 0)
    rows = []
    for _ in range(300):
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        rows.append((rng.choice(["r1", "r2"]), t, rng.randrange(1, 4), rng.randrange(-500, 2000)))
    rows.append(("r1", dt.datetime(2026, 3, 2, 0, 0, 0), 1, 5))
    rows.append(("r1", dt.datetime(2026, 3, 1, 23, 0, 0), 1, 7))
    dedup = {}
    for k, t, n, h in rows:
        dedup[(k, t)] = (n, h)
    rows = [(k, t, n, h) for (k, t), (n, h) in dedup.items()]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, n long, h long")
    got = {(r.k, r.t): (r._wn, r._wh) for r in rolling_mean_by_time(df, "k", "t", "n", "h", 60).collect()}
    for k, t, _, _ in rows:
        inside = [(n, h) for kk, tt, n, h in rows if kk == k and t - dt.timedelta(minutes=60) <= tt <= t]
        assert got[(k, t)] == (sum(n for n, _ in inside), sum(h for _, h in inside))
