"""Delivered energy and interval points against brute force, and repeated deliveries."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import points, table
from voltaic.plans import energy_points, remote
from voltaic.sources.point_store import add_points, read_points

PARTS = {"powerstat_package": ("package", ["current_power_consumption_watts", "current_dram_power_consumption_watts"], "cpu"), "nvidia_smi": ("index", ["power_draw"], "gpu")}
TRAFFIC = {f"node_network_{x}_total": f"network_{x}" for x in ("transmit_bytes", "transmit_packets", "receive_bytes", "receive_packets")} | {
    "node_disk_read_bytes_total": "io_bytes_read", "node_disk_written_bytes_total": "io_bytes_written", "node_disk_reads_completed_total": "io_reads", "node_disk_writes_completed_total": "io_writes"}


def none(value):
    return None if pd.isna(value) else value


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_host_energy_points(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    readings = defaultdict(lambda: defaultdict(dict))
    for offset, _, measurement, tags, fields, ts in points(root):
        device, wanted, kind = PARTS.get(measurement, (None, ["value"] * (measurement == "ipmi_sensor" and tags.get("name") == "instantaneous_power_reading"), "server"))
        for name in wanted:
            if name in fields and "server_id" in tags:
                place = tuple(tags.get(t) for t in ("country_code", "facility_id", "rack_id"))
                readings[tags["server_id"], f"{kind}_energy_consumption_joules"][ts].setdefault((tags.get(device), name), (offset, place, fields[name]))
    expected = {}
    for (server, field), times in readings.items():
        watts = {}
        for ts, parts in times.items():
            need = 2 if field.startswith("cpu") else 1
            whole = [v for (device, _), v in parts.items() if sum(d == device for d, _ in parts) == need]
            if whole:
                watts[ts] = (min(whole)[1], sum(w for *_, w in whole))
        order = sorted(watts)
        for a, b in zip(order, order[1:], strict=False):
            expected[server, field, a] = (watts[a][0], pytest.approx(watts[a][1] * (b - a) / 1e9, rel=1e-9, abs=1e-9))
    store = str(tmp_path / "store")
    for _ in range(2):
        rows = energy_points.host_energy_points(spark, root, store).collect()
        assert len(rows) == len(expected) == spark.read.parquet(store).count()
    assert {(r["server_id"], r["field"], r["ts_ns"]): (tuple(r)[:3], r["value"]) for r in rows} == expected
    assert len({k[1] for k in expected}) == 3


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_remote_interval_points(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    sites = {r["site_id"]: r for r in table(root, "sites")}
    servers = {(r["site_id"], r["instance"]): r["server_id"] for r in remote.load_server_map(spark, root).collect()}
    series = defaultdict(dict)
    for r in remote.load_series_export(spark, root).collect():
        name, device = r["measurement"], r["tags"].get("device")
        power = name == "ipmi_dcmi_power_consumption_watts"
        if power or name in TRAFFIC and (not name.startswith("node_network") or device and len(device) == 4 and device[:3] == "xge" and device[3] in "0123456789"):
            key, rank = (r["site_id"], "server_energy_consumption_kwh" if power else TRAFFIC[name], r["tags"].get("instance"), None if power else device), (r["polled_at"], r["line_id"], -r["pos"])
            if r["ts_ns"] not in series[key] or rank > series[key][r["ts_ns"]][0]:
                series[key][r["ts_ns"]] = (rank, r["value"])
    expected = {}
    for key, samples in series.items():
        order = sorted(samples)
        for a, b in zip(order, order[1:], strict=False):
            dt, value = b // 10**9 - a // 10**9, samples[b][1]
            if 0 < dt < 86_400:
                site = sites.get(key[0], {})
                place = tuple(none(site.get(c)) for c in ("country_code", "facility_id", "crawler_rack_id"))
                total = dt / 3600 * value / 1000 if key[3] is None and key[1].endswith("kwh") else value - samples[a][1]
                expected[(*key, b)] = (place, servers.get((key[0], key[2])) or "unknown_server", a, pytest.approx(total, rel=1e-9, abs=1e-9))
    store = str(tmp_path / "store")
    for _ in range(2):
        rows = energy_points.remote_interval_points(spark, root, store).collect()
        assert len(rows) == len(expected) == spark.read.parquet(store).count()
    assert {(r["site_id"], r["field"], r["instance"], r["device"], r["ts_ns"]): (tuple(r)[1:4], r["server_id"], r["prev_ts_ns"], r["value"]) for r in rows} == expected


def test_a_point_with_a_new_value_replaces_the_old_one(spark, tmp_path):
    store, keys = str(tmp_path / "store"), ["server", "ts_ns"]
    make = lambda rows: spark.createDataFrame(rows, "bucket string, server string, field string, ts_ns long, value double")
    deliver = lambda rows: add_points(make(rows), store, "server", "bucket", keys, ["server"])
    old = [("007", "a b", "watts", 5, 1.0), (None, None, "watts", 5, 2.0)]
    deliver(old)
    deliver([("007", "a b", "watts", 5, 3.0), *old[1:], ("007", "a b", "watts", 6, 4.0)])
    found = read_points(spark, store, keys).orderBy(F.col("server").desc(), "ts_ns").collect()
    assert [(r["bucket"], r["value"], r["line"]) for r in found] == [("007", 3.0, r"server,server=a\ b watts=3.0 5"), ("007", 4.0, r"server,server=a\ b watts=4.0 6"), (None, 2.0, "server watts=2.0 5")]
    assert spark.read.parquet(store).count() == 4
    deliver(old[:1])
    assert read_points(spark, store, keys).filter("server is not null and ts_ns = 5").first()["value"] == 1.0
