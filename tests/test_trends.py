"""Counter totals, power curves and hourly roll-ups against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tests.brute_force import points
from voltaic.plans import trends

DAY = 86_400 * 10**9


def test_running_totals_of_the_landed_counters(spark, sf001):
    series = defaultdict(dict)
    for _, _, measurement, tags, fields, ts in points(sf001):
        device = tags.get("interface" if measurement == "net" else "name", "")
        wanted = {"net": ("bytes_sent", "bytes_recv", "packets_sent", "packets_recv"), "diskio": ("reads", "writes", "read_bytes", "write_bytes")}.get(measurement, ())
        if "server_id" in tags and (device.startswith("eno") if measurement == "net" else device in ("sda", "sdb")):
            for f in set(wanted) & set(fields):
                series[tags["server_id"], measurement, device, f].setdefault(ts, fields[f])
    expected = {}
    for key, values in series.items():
        total, before = 0.0, None
        for ts in sorted(values):
            total += 0 if before is None else values[ts] if values[ts] < before else values[ts] - before
            before = values[ts]
            expected[*key, ts] = total
    got = {tuple(r)[:5]: r["total"] for r in trends.counter_running_totals(spark, sf001).collect()}
    assert got == pytest.approx(expected, rel=1e-12) and len(got) > 100


def test_totals_never_fall_over_days_and_reboots(spark):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(400) < 0.1, 0.1, rng.random(400) * 7.7)
    rows = [(i, "s", "net", "eno0", "f", int(i * DAY / 40), float(v)) for i, v in enumerate(values)]
    samples = spark.createDataFrame(rows, "offset long, server_id string, measurement string, device string, field string, ts_ns long, value double")
    totals = [r["total"] for r in trends.counter_totals(samples).orderBy("ts_ns").collect()]
    steps = [0.0] + [b if b < a else b - a for a, b in zip(values, values[1:], strict=False)]
    assert totals == sorted(totals) and np.allclose(totals, np.cumsum(steps), rtol=1e-12)


def lines_of_power(loads_and_watts: list[tuple]) -> list[tuple]:
    rows = []
    for server, ts, load, watts in loads_and_watts:
        rows.append((len(rows), server, ts, "cpu", {"cpu": "cpu-total"}, {} if load is None else {"usage_active": load}))
        rows.append((len(rows), server, ts, "ipmi_sensor", {"name": "instantaneous_power_reading"}, {} if watts is None else {"value": watts}))
    return rows


def test_power_curves(spark):
    rng = np.random.default_rng(4)
    load = rng.random(50) * 100
    far = 1e9 + 0.5 * load + rng.normal(size=50)
    cases = [("line", i, float(x), 100 + 2.5 * float(x)) for i, x in enumerate(load)] + [("far", i, float(x), float(w)) for i, (x, w) in enumerate(zip(load, far, strict=True))]
    cases += [("still", i, 30.0, 100.0 + i) for i in range(5)] + [("flat", i, float(i), 90.1) for i in range(5)] + [("one", 1, 5.0, 80.0), ("apart", 1, 5.0, None), ("apart", 2, None, 7.0)]
    rows = lines_of_power(cases) + [(9999, "line", 3, "cpu", {"cpu": "cpu-total"}, {"usage_active": 99.0}), (9998, "line", 900, "cpu", {"cpu": "cpu0"}, {"usage_active": 1.0})]
    table = spark.createDataFrame(rows, "offset long, server_id string, ts_ns long, measurement string, tags map<string,string>, fields map<string,double>").repartition(7)
    got = {r["server_id"]: tuple(r)[1:] for r in trends.power_curve(table).collect()}
    slope, idle = np.polyfit(load / 100, far - 1e9, 1)
    assert got["line"] == pytest.approx((50, 100.0, 250.0, 1.0))
    assert got["far"][1] - 1e9 == pytest.approx(idle, abs=1e-5) and got["far"][2] == pytest.approx(slope, rel=1e-6) and got["far"][3] == pytest.approx(np.corrcoef(load, far - 1e9)[0, 1] ** 2, rel=1e-6)
    assert got["still"] == (5, None, None, None) and got["one"] == (1, None, None, None) and "apart" not in got
    assert got["flat"][0] == 5 and got["flat"][1] == pytest.approx(90.1) and got["flat"][2] == pytest.approx(0, abs=1e-9) and got["flat"][3] is None
