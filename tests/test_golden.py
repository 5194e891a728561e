"""Small hand-computed cases for the interval operators.

Times are seconds after 2024-01-01T00:00:00Z; values are made up for the test.
"""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from voltaic.operators import counters, enrich, transforms
from voltaic.sources.server_maps import parse_server_maps

T0 = 1_704_067_200
S = 1_000_000_000


def samples(spark, points, field="v", tags=None):
    rows = [("m", tags or {"host": "h"}, field, float(v), (T0 + t) * S, i) for i, (t, v) in enumerate(points)]
    return spark.createDataFrame(rows, "measurement string, tags map<string,string>, field string, value double, "
                                       "ts_ns long, seq long")


def by_time(df, col="value"):
    return {(r.ts_ns // S - T0): r[col] for r in df.collect()}


def close(a, b):
    assert set(a) == set(b), (a, b)
    for k in a:
        assert math.isclose(a[k], b[k], rel_tol=1e-9), (k, a[k], b[k])


G1 = [(0, 100), (30, 160), (60, 190), (90, 10)]
G4 = [(0, 100), (30, 200), (90, 300), (86490, 400), (86520, 500)]


def test_g1_delta(spark):
    close(by_time(counters.counter_delta(samples(spark, G1))), {30: 60, 60: 30, 90: -180})


def test_g2_rate(spark):
    close(by_time(counters.counter_rate(samples(spark, G1))), {30: 2, 60: 1, 90: -6})


def test_g3_complement(spark):
    got = counters.counter_complement(samples(spark, [(0, 1000), (30, 1024), (60, 1030)]))
    close(by_time(got), {30: 0.2, 60: 0.8})


@pytest.mark.parametrize("compat,factor", [(False, 1), (True, 1000)])
def test_g4_joules(spark, compat, factor):
    got = counters.energy_joules(samples(spark, G4), ["measurement"], compat=compat)
    close(by_time(got), {0: 3000 * factor, 30: 12000 * factor, 90: 25920000 * factor, 86490: 12000 * factor})


def test_g5_kwh(spark):
    got = counters.energy_kwh(samples(spark, G4), ["measurement"])
    close(by_time(got), {30: 1 / 600, 90: 0.005, 86520: 1 / 240})


def test_g6_cpu_pairing(spark):
    pkg = [("m", {"package": "0"}, "pkg", v, (T0 + t) * S, i) for i, (t, v) in enumerate([(0, 40), (30, 60), (60, 70)])]
    dram = [("m", {"package": "0"}, "dram", v, (T0 + t) * S, 10 + i) for i, (t, v) in enumerate([(0, 10), (60, 20)])]
    df = spark.createDataFrame([(a, b, c, float(d), e, f) for a, b, c, d, e, f in pkg + dram],
                               "measurement string, tags map<string,string>, field string, value double, ts_ns long, seq long")
    totals = counters.align_fields(df, ["measurement"], ["pkg", "dram"]).withColumn("seq", F.lit(0))
    close(by_time(counters.energy_joules(totals, ["measurement"])), {0: 3000})


def test_g7_gpu_sum(spark):
    g0 = samples(spark, [(0, 100), (30, 120), (60, 90)], tags={"index": "0"})
    g1 = samples(spark, [(0, 150), (30, 180)], tags={"index": "1"})
    totals = counters.sum_across_devices(g0.unionByName(g1), ["measurement"]).withColumn("seq", F.lit(0))
    close(by_time(counters.energy_joules(totals, ["measurement"])), {0: 7500, 30: 9000})


def test_g9_skip_repeated_clock(spark):
    rows = [(i + 1, "s", "f", c, i * S) for i, c in enumerate([100, 100, 160, 100])]
    items = spark.createDataFrame(rows, "poll_id long, site_id string, field string, clock long, poll_ns long")
    kept = counters.skip_repeated_clock(items, ["site_id", "field"], [F.col("poll_id")])
    assert sorted(r.poll_id for r in kept.collect()) == [1, 3, 4]


def test_g10_newer_than_seen(spark):
    rows = [(i + 1, "s", c * S) for i, c in enumerate([100, 100, 160, 100])]
    df = spark.createDataFrame(rows, "poll_id long, series string, ts_ns long")
    kept = counters.newer_than_seen(df, ["series"], [F.col("poll_id")], F.lit(0))
    assert sorted(r.poll_id for r in kept.collect()) == [1, 3]


def test_g11_rate_first_point_of_a_time_wins(spark):
    close(by_time(counters.counter_rate(samples(spark, [(0, 100), (0, 130), (30, 160)]))), {30: 2})


def test_g12_interval_sum_uses_second_point_as_predecessor(spark):
    got = counters.sum_interval_deltas(samples(spark, [(0, 100), (0, 130), (30, 160)]))
    close(by_time(got), {30: 30})


def _wall(ts: str) -> int:
    d = datetime.datetime.fromisoformat(ts).replace(tzinfo=datetime.timezone.utc)
    return int(d.timestamp()) * S


@pytest.mark.parametrize("wall,want,want_compat", [
    ("2024-07-15T12:00:00", "2024-07-15T10:00:00", "2024-07-15T10:00:00"),
    ("2024-03-31T01:30:00", "2024-03-31T00:30:00", "2024-03-30T23:30:00"),
])
def test_g13_g14_shift_to_utc(spark, wall, want, want_compat):
    df = spark.createDataFrame([(_wall(wall),)], "ts_ns long")
    assert transforms.shift_to_utc(df, "Europe/Berlin").first().ts_ns == _wall(want)
    assert transforms.shift_to_utc(df, "Europe/Berlin", compat=True).first().ts_ns == _wall(want_compat)
    assert transforms.shift_to_utc(df, "UTC").first().ts_ns == _wall(wall)


def test_g15_server_lookup(spark):
    maps = spark.createDataFrame([(1, "site", datetime.datetime(2024, 1, 1), '{"h1":"s1"}')],
                                 "map_id long, site_id string, published_at timestamp, body string")
    servers = parse_server_maps(maps).rows
    df = spark.createDataFrame([("site", "h1"), ("site", "h2")], "site_id string, instance string")
    got = {r.instance: r.server_id for r in enrich.attach_server_id(df, servers).collect()}
    assert got == {"h1": "s1", "h2": "unknown_server"}


def test_g16_pod_labels_override(spark):
    pods = spark.createDataFrame([("p1", {"app": "web"})], "pod_id string, labels map<string,string>")
    rows = [("/pods/cri-containerd-p1.scope", {"app": "old", "x": "1"}), ("/pods/cri-containerd-p2.scope", {}),
            ("/", {}), (None, {})]
    df = spark.createDataFrame(rows, "id string, tags map<string,string>")
    good, rejects = enrich.enrich_pod_labels(df, pods)
    got = good.collect()
    assert len(got) == 1 and got[0].tags == {"app": "web", "x": "1"}
    assert rejects.count() == 3


def test_g8_and_filters(spark):
    df = samples(spark, [(0, 1)], tags={"interface": "eno1", "name": "fan2"})
    assert transforms.keep_by_tag(df, {"interface": ["eno*"]}).count() == 1
    assert transforms.drop_by_tag(df, {"interface": ["all"]}).count() == 1
    assert transforms.drop_by_tag(df, {"interface": ["eno?"]}).count() == 0
    assert transforms.keep_fields(df, ["v"]).count() == 1 and transforms.drop_fields(df, ["v"]).count() == 0
    stamped = transforms.add_static_tags(df, {"interface": "other", "server_id": "s"}).first().tags
    assert stamped["interface"] == "eno1" and stamped["server_id"] == "s"
    renamed = transforms.rename_metrics(df, [{"scope": transforms.measurement_is(["m"]), "measurement": "server",
                                              "fields": {"v": "w"}, "tags": {"interface": "device"}}]).first()
    assert (renamed.measurement, renamed.field, renamed.tags.get("device")) == ("server", "w", "eno1")
    assert transforms.scale_fields(df, ["v"], 0.01).first().value == 0.01
