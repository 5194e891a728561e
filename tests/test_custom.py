"""User functions over ordered series equal the built-in sequential result."""

from __future__ import annotations

import math

import pandas as pd

from voltaic.operators.user_function import apply_per_series, counter_diff
from voltaic.plans import custom, host

DAY = 86_400 * 10**9


def test_rates_equal_host_deltas_over_time(spark, sf001):
    rates = {(r.server_id, r.device, r.field, r.ts_ns): r for r in custom.per_series_user_function(spark, sf001).collect()}
    names = {v: k for k, v in {
        "bytes_sent": "network_transmit_bytes", "bytes_recv": "network_received_bytes",
        "packets_sent": "network_transmit_packets", "packets_recv": "network_received_packets"}.items()}
    deltas = host.host_network(spark, sf001).collect()
    assert len(deltas) == len(rates)
    for d in deltas:
        r = rates[(d.server_id, d.device, names[d.field], d.ts_ns)]
        assert r.prev_ts_ns == d.prev_ts_ns
        assert math.isclose(r.value, d.value / ((d.ts_ns - d.prev_ts_ns) / 1e9), rel_tol=1e-12)


def test_history_crosses_days(spark):
    # A made-up counter whose points straddle two midnights.
    rows = [("a", t, float(t // 10**9)) for t in [DAY - 30 * 10**9, DAY + 30 * 10**9, 3 * DAY]]
    df = spark.createDataFrame(rows, "k string, ts_ns long, value double")
    out = apply_per_series(df, ["k"], counter_diff, "k string, prev_ts_ns long, ts_ns long, value double",
                           out_columns=["k", "prev_ts_ns", "ts_ns", "value"])
    got = sorted((r.prev_ts_ns, r.ts_ns, r.value) for r in out.collect())
    assert got == [(DAY - 30 * 10**9, DAY + 30 * 10**9, 60.0), (DAY + 30 * 10**9, 3 * DAY, 3 * 86400.0 - 86430.0)]


def test_user_function_may_return_nothing(spark):
    df = spark.createDataFrame([("a", 1, 1.0)], "k string, ts_ns long, value double")
    out = apply_per_series(df, ["k"], lambda h, r: pd.DataFrame({"k": pd.Series([], dtype=object),
                                                                   "n": pd.Series([], dtype="int64")}), "k string, n long")
    assert out.count() == 0
