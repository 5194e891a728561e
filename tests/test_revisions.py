"""Results that late rows revise, and user logic with lasting state: any split gives the same table."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.brute_force import points
from voltaic.sources.tables import read_table
from voltaic.streaming import jobs
from voltaic.streaming.io import read_landed, run, start_append
from voltaic.streaming.revisions import read_revised

MINUTE, DAY = 60 * 10**9, 86_400 * 10**9


def meter_readings(root: str) -> list[tuple]:
    return [(offset, tags, fields["value"], ts) for offset, _, measurement, tags, fields, ts in points(root)
            if measurement == "ipmi_sensor" and tags.get("name") == "instantaneous_power_reading" and "server_id" in tags and "value" in fields]


def load(readings: list[tuple]) -> dict:
    first, minutes = {}, defaultdict(lambda: defaultdict(list))
    for _, tags, watts, ts in sorted(readings, key=lambda r: r[0]):
        if "facility_id" in tags:
            first.setdefault((tags["server_id"], ts), (tags["facility_id"], watts))
    for (server, ts), (facility, watts) in first.items():
        minutes[facility, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts // MINUTE * 60)][server].append(watts)
    return {k: (len(v), pytest.approx(sum(sum(w) / len(w) for w in v.values()), rel=1e-9)) for k, v in minutes.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_facility_load_for_any_split(spark, sf001, tmp_path, seed):
    readings = jobs.facility_readings(read_table(spark, sf001, "agent_lines")).cache()
    offsets = [r["offset"] for r in readings.select("offset").distinct().collect()]
    rng = random.Random(seed)
    rng.shuffle(offsets)  # rows may arrive in any order
    target, edges = str(tmp_path / "load"), sorted(rng.sample(range(len(offsets)), 2))
    slices = [offsets[: edges[0]], offsets[edges[0] : edges[1]], [], offsets[edges[1] :]]
    for i, part in enumerate(slices):
        batch = readings.filter(readings["offset"].isin(part)) if part else readings.limit(0)
        jobs.revise_facility_load(batch, i, target)
        if i == 1:
            jobs.revise_facility_load(batch, i, target)  # as after a crash between the write and the stream's commit
    got = {(r["facility_id"], r["minute"]): (r["servers"], r["watts"]) for r in read_revised(spark, target).collect()}
    assert got == load(meter_readings(sf001)) and len(got) > 20


def test_a_batch_reads_and_writes_only_the_hours_it_touches(spark, tmp_path):
    schema, target = "facility_id string, server_id string, ts_ns long, offset long, watts double", str(tmp_path / "load")
    for i, hour in enumerate((0, 1, 1)):
        jobs.revise_facility_load(spark.createDataFrame([("f", f"s{i}", hour * 60 * MINUTE, i, 5.0)], schema), i, target)
    written = sorted((p.parent.name.split("=")[1][:1], p.name) for p in (tmp_path / "load" / "rows").glob("*/_part=*"))
    assert written == [("0", "_part=0"), ("1", "_part=1"), ("2", "_part=1")]
    assert sorted((r["minute"].hour, r["servers"], r["watts"]) for r in read_revised(spark, target).collect()) == [(0, 1, 5.0), (1, 2, 10.0)]


def metered(readings: list[tuple]) -> dict:
    last, out = {}, {}
    for _, tags, watts, ts in readings:
        server = tags["server_id"]
        if server not in last or ts > last[server][0]:
            before = last.get(server)
            total = 0.0 if before is None else before[2] + (before[1] * (ts - before[0]) / 3.6e15 if ts - before[0] < DAY else 0)
            last[server] = (ts, watts, total)
            out[server, ts] = total
    return out


def test_energy_meter_over_a_stored_table_and_a_restarted_stream(spark, sf001, tmp_path):
    table, readings = read_table(spark, sf001, "agent_lines"), meter_readings(sf001)
    expected = pytest.approx(metered(readings), rel=1e-12)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # several calls for each server
    try:
        stored = jobs.energy_meter(table).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r["server_id"], r["ts_ns"]): r["total_kwh"] for r in stored if r["kind"] == "row"} == expected
    assert sum(r["ts_ns"] if r["kind"] == "dropped" else 1 for r in stored) == len(readings)
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    middle = table.selectExpr("percentile(offset, 0.4)").first()[0]
    for part in (f"offset <= {middle}", f"offset > {middle}"):
        table.filter(part).coalesce(1).write.mode("append").parquet(landing)
        run(start_append(jobs.energy_meter(read_landed(spark, landing, table.schema)), sink, checkpoint))
    streamed = spark.read.parquet(sink).filter("kind = 'row'").collect()
    assert len(streamed) == len(metered(readings)) and {(r["server_id"], r["ts_ns"]): r["total_kwh"] for r in streamed} == expected
