"""GPU energy by pod and daily footprints against brute force."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pandas as pd
import pytest

from tests.brute_force import points, table
from voltaic.operators.spans import join_spans
from voltaic.plans import workloads

HOUR, DAY = 3_600 * 10**9, 86_400 * 10**9


def ns(stamp) -> int:
    return pd.Timestamp(stamp).value


def day(ts: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ts // DAY)


def pod_of(cgroup) -> str | None:
    found = re.search(r"cri-containerd-([^.]*)\.scope", cgroup) if isinstance(cgroup, str) else None
    return found and found[1]


def spans(readings: dict) -> list[tuple]:
    """(start, end, joules) between neighbours less than a day apart."""
    times = sorted(readings)
    return [(a, b, readings[a] * (b - a) / 1e9) for a, b in zip(times, times[1:], strict=False) if b - a < DAY]


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_gpu_energy_by_pod(spark, request, scale):
    root = request.getfixturevalue(scale)
    gpus, seen = defaultdict(dict), defaultdict(set)
    for _, agent, measurement, tags, fields, ts in points(root):
        if measurement == "nvidia_smi" and "power_draw" in fields and "uuid" in tags:
            gpus[agent, tags["uuid"]].setdefault(ts, fields["power_draw"])
    for r in table(root, "gpu_processes"):
        busy = 0 if pd.isna(r["sm_percent"]) else int(r["sm_percent"])
        seen[r["agent"], r["gpu_uuid"]].add((ns(r["sampled_at"]), r["pid"], r["cgroup"] if isinstance(r["cgroup"], str) else None, None if pd.isna(r["sm_percent"]) else busy, str(r["memory_mib"])))
    expected, whole = defaultdict(float), defaultdict(float)
    for gpu, readings in gpus.items():
        for start, end, joules in spans(readings):
            inside = [(pod_of(c), busy or 0) for t, _, c, busy, _ in seen[gpu] if start <= t < end]
            total = sum(b for _, b in inside)
            whole[gpu[0], day(start)] += joules / 3.6e6
            for pod, busy in inside if total else [(None, 1)]:
                expected[gpu[0], day(start), pod] += joules * busy / (total or 1) / 3.6e6
    got = {tuple(r)[:3]: r["energy_kwh"] for r in workloads.gpu_energy_by_pod(spark, root).collect()}
    assert got == pytest.approx({k: v for k, v in expected.items() if v > 0}, rel=1e-9)
    for key, kwh in whole.items():
        assert sum(v for k, v in got.items() if k[:2] == key) == pytest.approx(kwh, rel=1e-9)


def test_spans_over_bucket_edges(spark):
    edges = [(1, 0, HOUR), (2, HOUR, HOUR + 1), (3, HOUR + 1, 5 * HOUR), (4, -7, 0), (5, 9, 9)]
    at = [-8, -7, -1, 0, HOUR - 1, HOUR, HOUR + 1, 3 * HOUR, 5 * HOUR - 1, 5 * HOUR]
    found = join_spans(spark.createDataFrame([("k", t) for t in at], "k string, t long"), spark.createDataFrame([("k", *e) for e in edges], "k string, n int, a long, b long"), ["k"], "t", "a", "b")
    assert sorted((r["t"], r["n"]) for r in found.collect()) == sorted((t, n) for t in at for n, a, b in edges if a <= t < b)


def intensities(root: str) -> dict:
    best = {}
    for r in table(root, "grid_responses"):
        if r["data_type"] == "carbon-intensity":
            for e in json.loads(r["body"]).get("history") or [] if r["body"].startswith("{") else []:
                if e.get("carbonIntensity") is not None:
                    key, rank = (r["site_id"], ns(pd.Timestamp(e["datetime"]).tz_convert(None)) // HOUR), (r["polled_at"], r["response_id"])
                    if key not in best or rank > best[key][0]:
                        best[key] = (rank, e["carbonIntensity"])
    return {k: v for k, (_, v) in best.items()}


def meters(root: str, by) -> dict:
    found = defaultdict(dict)
    for _, agent, measurement, tags, fields, ts in points(root):
        if measurement == "ipmi_sensor" and tags.get("name") == "instantaneous_power_reading" and "value" in fields and by(agent, tags):
            found[by(agent, tags)].setdefault(ts, (agent, fields["value"]))
    return found


def test_footprints_add_up_by_site_and_by_namespace(spark, sf01):
    site, grid = {r["agent"]: r["site_id"] for r in table(sf01, "agents")}, intensities(sf01)
    by_site, by_day = defaultdict(lambda: [0.0, 0.0, 0.0]), defaultdict(lambda: [0.0, 0.0, 0.0])
    for out, by in ((by_site, lambda agent, tags: tags.get("server_id")), (by_day, lambda agent, tags: agent)):
        for readings in meters(sf01, by).values():
            for start, _, joules in spans({t: w for t, (_, w) in readings.items()}):
                place = site[readings[start][0]]
                g = grid.get((place, start // HOUR))
                row = out[(place, day(start)) if out is by_site else day(start)]
                for i, amount in enumerate((joules, joules if g is not None else 0, joules * (g or 0))):
                    row[i] += amount / 3.6e6
    hosts = {r["site_id"] for r in table(sf01, "sites") if r["profile"] == "host"}
    got = {(r["site_id"], r["date"]): [r["energy_kwh"], r["covered_kwh"], r["carbon_grams"]] for r in workloads.fleet_carbon_daily(spark, sf01).collect()}
    assert {k for k in got if k[0] in hosts} == set(by_site) and any(k[0] not in hosts for k in got)
    assert all(got[k] == pytest.approx(v, rel=1e-9) for k, v in by_site.items())
    rows = workloads.workload_carbon_daily(spark, sf01).collect()
    totals = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in rows:
        for i in range(3):
            totals[r["date"]][i] += r[2 + i]
    assert totals.keys() == by_day.keys() and all(totals[k] == pytest.approx(v, rel=1e-9) for k, v in by_day.items())
    assert len({r["namespace"] for r in rows}) > 2


def test_remote_servers_of_a_site(spark, sf01):
    from pyspark.sql import functions as F

    from voltaic.plans import remote
    sites = {r["site_id"]: r for r in table(sf01, "sites")}
    best = {}
    for r in remote.load_series_export(spark, sf01).filter(F.col("measurement") == "ipmi_dcmi_power_consumption_watts").collect():
        key, rank = (r["site_id"], r["tags"]["instance"], r["ts_ns"]), (r["polled_at"], r["line_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["value"])
    series, expected, servers = defaultdict(dict), defaultdict(float), defaultdict(set)
    for (s, instance, ts), (_, value) in best.items():
        series[s, instance][ts] = value
    for (s, instance), readings in series.items():
        for start, _, joules in spans(readings):
            expected[s, day(start)] += joules / 3.6e6
            servers[s, day(start)].add(instance)
    got = {(r["site_id"], r["date"]): (r["servers"], r["energy_kwh"]) for r in workloads.fleet_carbon_daily(spark, sf01).collect() if sites[r["site_id"]]["profile"] == "remote"}
    assert got.keys() == expected.keys() and all(got[k] == (len(servers[k]), pytest.approx(expected[k], rel=1e-9)) for k in got)


def test_pod_cpu_splits_a_server(spark):
    scope = "/a/cri-containerd-{}.scope"
    rows = [(1, 1, "a1", scope.format("p"), "total", 0, 10.0), (2, 1, "a1", scope.format("p"), "total", HOUR, 40.0), (3, 1, "a1", scope.format("p"), "total", 2 * HOUR, 5.0),
            (2, 2, "a1", scope.format("q"), "total", HOUR, 7.0), (4, 2, "a1", scope.format("q"), "total", DAY + 1, 17.0), (5, 1, "a1", "/", "total", 0, 1.0), (6, 1, "a1", "/", "total", 5, 9.0),
            (7, 1, "a1", scope.format("p"), "cpu00", 0, 1.0), (8, 1, "a1", scope.format("p"), "cpu00", 9, 5.0), (9, 1, "a1", scope.format("p"), "total", HOUR, 99.0)]
    used = workloads.pod_cpu_daily(spark.createDataFrame(rows, "scrape_id long, sample_no int, agent string, id string, cpu string, ts_ns long, value double"))
    assert sorted(map(tuple, used.collect())) == [("a1", day(0), "p", 30.0), ("a1", day(DAY), "q", 10.0)]
