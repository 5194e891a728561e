"""Suppression of unchanged repeats against a sequential brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from voltaic.operators.suppress import suppress_unchanged

S = 1_000_000_000
DAY = 86_400 * S


def brute_force(points, interval_s=600):
    """points: list of (series, ts, value), one per series and time."""
    out = []
    by_series = {}
    for p in sorted(points, key=lambda p: (p[0] or "", p[1])):
        by_series.setdefault(p[0], []).append(p)
    for series, pts in by_series.items():
        last = None
        for s, t, v in pts:
            if last is None or v != last[1] or t - last[0] >= interval_s * S:
                out.append((s, t))
                last = (t, v)
    return sorted(out, key=lambda x: (x[0] or "", x[1]))


def run(spark, points, interval_s=600):
    df = spark.createDataFrame(points, "series string, ts_ns bigint, value double")
    got = suppress_unchanged(df, ["series"], F.col("value"), interval_s=interval_s)
    return sorted(((r.series, r.ts_ns) for r in got.collect()), key=lambda x: (x[0] or "", x[1]))


def test_golden_case(spark):
    pts = [("a", t * S, float(v)) for t, v in [(0, 5), (30, 5), (60, 6), (630, 6), (660, 6), (690, 5)]]
    assert run(spark, pts) == [("a", 0), ("a", 60 * S), ("a", 660 * S), ("a", 690 * S)]


def test_long_runs_across_days_match_brute_force(spark):
    # Random series made up for the test: long constant runs, gaps around the
    # 600 s interval and across midnight, and a NULL series key.
    rng = random.Random(7)
    pts = []
    for series in ["s1", "s2", None]:
        t = 0
        value = 1.0
        while t < 4 * DAY:
            step = rng.choice([30, 30, 30, 45, 290, 599, 600, 601, 3_600, 90_000]) * S
            t += step
            if rng.random() < 0.02:
                value += 1.0
            pts.append((series, t + rng.randrange(0, S), value))
    assert run(spark, pts) == brute_force(pts)


def test_entry_inside_first_interval_of_day(spark):
    # A run that crosses midnight with the last emission shortly before it.
    pts = [("a", DAY - 100 * S + i * 30 * S, 1.0) for i in range(40)]
    assert run(spark, pts) == brute_force(pts)


def test_empty_input(spark):
    assert run(spark, []) == []


def test_buckets_cut_by_small_batches(spark):
    # Made-up series of very different lengths, read in batches of seven rows.
    rng = random.Random(11)
    pts = [(f"s{s}", (i * 200 + rng.randrange(100)) * S, float(i // rng.choice([5, 40])))
           for s in range(12) for i in range(rng.choice([1, 3, 7, 14, 900]))]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert run(spark, pts) == brute_force(pts)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
