"""Line-protocol reading, writing and delivery."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from voltaic.plans import lines
from voltaic.sources.line_protocol import parse_lines
from voltaic.sources.sinks import format_line, plan_batches, write_batches

# Hand-written lines covering the grammar; the values are made up for the test.
ODD_LINES = [
    (1, r"cpu,host=a,cpu=cpu0 usage_active=1.5,usage_idle=98i 1700000000000000000"),
    (2, r'weird\ name,tag\,key=va\ lue\=x f=1e3,s="q \"x\"",t=t 1700000000000000001'),
    (3, r'm,a=b msg="hello, world = yes",ok=false,n=-2i 5'),
    (4, r"m,a=b f=1 2 3"),
    (5, r"m,a=b  f=1 2"),
    (6, r"m,a=b,a=c f=1 2"),
    (7, r"m,a=b f=n/a 2"),
    (8, r"m,a=b f=1 2.5"),
    (9, ""),
    (10, "# a comment"),
    (11, r"m,a=b f=1"),
    (12, r"m f=1,f=2 3"),
    (13, r"m,a=b f=.5,g=-1.25E-2,u=7 4"),
    (14, r"m,a=b f=7u 4"),
    (15, r"m,a=b f=TRUE 4"),
]


def _frame(spark):
    return spark.createDataFrame(ODD_LINES, "offset long, line string").withColumn("agent", F.lit("x"))


def test_parse_valid_lines(spark):
    parsed = parse_lines(_frame(spark))
    rows = {r.offset: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 13]
    assert rows[1].measurement == "cpu" and rows[1].tags == {"host": "a", "cpu": "cpu0"}
    assert rows[1].fields == {"usage_active": 1.5, "usage_idle": 98.0}
    assert rows[2].measurement == "weird name"
    assert rows[2].tags == {"tag,key": "va lue=x"}
    assert rows[2].fields == {"f": 1000.0} and rows[2].text_fields == {"s": 'q "x"', "t": "true"}
    assert rows[3].text_fields == {"msg": "hello, world = yes", "ok": "false"} and rows[3].fields == {"n": -2.0}
    assert rows[3].ts_ns == 5
    assert rows[13].fields == {"f": 0.5, "g": -0.0125, "u": 7.0}


def test_rejects_carry_reason_and_text(spark):
    rejects = {r.offset: r.reason for r in parse_lines(_frame(spark)).rejects.collect()}
    assert set(rejects) == {4, 5, 6, 7, 8, 11, 12, 14, 15}
    assert rejects[5] == "doubled separator"
    assert rejects[6] == "repeated key" and rejects[12] == "repeated key"
    assert rejects[7] == rejects[14] == rejects[15] == "unquoted non-numeric value"
    assert rejects[8] == "non-integer time"
    assert rejects[11] == "missing part"


def _same_point(a, b):
    assert a.measurement == b.measurement and a.tags == b.tags and a.ts_ns == b.ts_ns
    assert a.text_fields == b.text_fields
    assert set(a.fields) == set(b.fields)
    for k in a.fields:
        assert math.isclose(a.fields[k], b.fields[k], rel_tol=0, abs_tol=0)


def test_export_round_trips_odd_lines(spark):
    points = parse_lines(_frame(spark)).rows
    out = points.select("offset", format_line(F.col("measurement"), F.col("tags"), F.col("fields"),
                                              F.col("text_fields"), F.col("ts_ns")).alias("line"))
    back = {r.offset: r for r in parse_lines(out.withColumn("agent", F.lit("x"))).rows.collect()}
    for p in points.collect():
        _same_point(p, back[p.offset])


def test_export_round_trips_agent_lines(spark, sf001):
    exported = lines.export_line_protocol(spark, sf001)
    original = {r.offset: r for r in lines.load_line_protocol(spark, sf001).collect()}
    back = parse_lines(exported.withColumn("agent", F.lit("x"))).rows.collect()
    assert len(back) == len(original)
    for r in back:
        _same_point(r, original[r.offset])


def test_batches_are_bounded_numbered_and_complete(spark):
    # Points made up for the test; one facility is far larger than the others.
    rows = [(f"f{i % 3 if i < 2500 else 0}", f"m,a=b v={i} {i}") for i in range(5200)]
    df = spark.createDataFrame(rows, "facility_id string, line string")
    planned = plan_batches(df, "facility_id", batch_size=1000, points_per_task=1500)
    batches = planned.groupBy("facility_id", "batch_no").count().collect()
    per_bucket = {}
    for b in batches:
        assert 1 <= b["count"] <= 1000
        per_bucket.setdefault(b.facility_id, []).append(b.batch_no)
    for bucket, numbers in per_bucket.items():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))
    counts = {r.facility_id: r["count"] for r in df.groupBy("facility_id").count().collect()}
    assert {k: sum(b["count"] for b in batches if b.facility_id == k) for k in counts} == counts
    assert planned.select("line").distinct().count() == 5200


def test_store_receives_every_point_once_also_on_rerun(spark):
    rows = [(f"f{i % 2}", f"m,a=b v={i} {i}") for i in range(2300)]
    df = spark.createDataFrame(rows, "facility_id string, line string")
    store = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        write_batches(plan_batches(df, "facility_id"), store, "facility_id")
    back = spark.read.text(store)
    assert back.count() == 2300 and back.distinct().count() == 2300
    assert {"bucket=f0", "bucket=f1"} <= set(os.listdir(store))


def test_deliver_batched_counts_distinct_facility_points(spark, sf001):
    got = lines.deliver_batched(spark, sf001).collect()
    assert all(1 <= r.points <= 1000 for r in got)
    total = sum(r.points for r in got)
    expected = lines.facility_points(spark, sf001).count()
    assert total == expected
