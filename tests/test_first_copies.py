"""First copies in streams, on lines and samples made up for the test."""

from __future__ import annotations

import datetime

from voltaic.functions.timeconv import NS_PER_S
from voltaic.session import fresh_path
from voltaic.streaming import jobs
from voltaic.streaming.io import read_landed, run, start_append

START = 1_699_999_200 * NS_PER_S  # a full hour


def test_state_is_kept_for_hours_of_lines_and_not_for_each_line(spark):
    landing, sink, checkpoint = (fresh_path(spark, name) for name in ("landing", "sink", "checkpoint"))
    at = datetime.datetime(2023, 11, 15)
    lines = [(i, "a", at, f"m v={i} {START + i * NS_PER_S}") for i in range(200)]
    again = [(200, "a", at + datetime.timedelta(hours=24), lines[0][3]), (201, "a", at + datetime.timedelta(hours=25), lines[1][3]),
             (202, "b", at, lines[2][3]), (203, "a", at, "no time"), (204, "a", at, "no time")]
    for rows in (lines, again):
        made = spark.createDataFrame(rows, "offset long, agent string, received_at timestamp, line string")
        made.write.mode("append").parquet(landing)
        query = start_append(jobs.dedup_agent_lines(read_landed(spark, landing, made.schema, None)), sink, checkpoint)
        run(query)
    assert sorted(r.offset for r in spark.read.parquet(sink).collect()) == [*range(200), 201, 202, 203]
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= 3 * jobs.LINE_PARTS


def test_routed_samples_are_written_once_in_few_files(spark):
    landing, sink, checkpoint = (fresh_path(spark, name) for name in ("landing", "sink", "checkpoint"))
    sites = spark.createDataFrame([("s", "UTC")], "site_id string, store_time_zone string")
    line = '{"metric":{"__name__":"ipmi_dcmi_power_consumption_watts","instance":"i%d"},"values":[1,1,2],"timestamps":[1700000000000,1700000000000,1700000000000]}'
    at = datetime.datetime(2023, 11, 15)
    for begin in (0, 20):
        made = spark.createDataFrame([(begin + i, "s", at, line % i) for i in range(40)], "line_id long, site_id string, polled_at timestamp, line string")
        made.write.mode("append").parquet(landing)
        rows, _ = jobs.route_keyed_streams(read_landed(spark, landing, made.schema, None), sites)
        run(start_append(rows, sink, checkpoint, ["measurement", "date"]))
    written = spark.read.parquet(sink)
    assert sorted((r.instance, r.value) for r in written.collect()) == sorted((f"i{i}", v) for i in range(40) for v in (1.0, 2.0))
    assert len(written.inputFiles()) <= jobs.FILES_PER_DATE
