"""Bad input becomes a reject and leaves the good rows beside it alone (all input is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from voltaic.plans.facility import facility_power_parsed
from voltaic.plans.host import gpu_energy_joules
from voltaic.sources.facility_polls import parse_polls
from voltaic.sources.scrapes import parse_scrapes
from voltaic.sources.series_export import parse_export_lines
from voltaic.sources.server_maps import parse_server_maps
from voltaic.sources.sinks import write_batches
from voltaic.streaming.series_state import _combine_value

NOW = dt.datetime(2026, 3, 16, 12)


def test_facility_item_without_key(spark):
    items = [{"key_": "a", "lastclock": "10", "lastvalue": "1"}, {"lastclock": "10", "lastvalue": "2"}, {"key_": "b", "lastclock": "10", "lastvalue": "3"}]
    parsed = parse_polls(spark.createDataFrame([(1, "s", NOW, json.dumps({"result": items}))], "poll_id long, site_id string, polled_at timestamp, response string"))
    assert sorted((r["key"], r["value"]) for r in parsed.rows.collect()) == [("a", 1.0), ("b", 3.0)]
    assert [r["reason"] for r in parsed.rejects.collect()] == ["item without key"]


def test_server_map_must_be_flat_and_keeps_escaped_text(spark):
    maps = [(1, "flat", NOW, '{"h\\u00e9": "a\\"b", "x": "1", "x": "2"}'), (2, "nested", NOW, '{"a": {"b": "c"}}'), (3, "empty", NOW, "{}")]
    parsed = parse_server_maps(spark.createDataFrame(maps, "map_id long, site_id string, published_at timestamp, body string"))
    assert {(r["site_id"], r["instance"], r["server_id"]) for r in parsed.rows.collect()} == {("flat", "hé", 'a"b'), ("flat", "x", "2")}
    assert [r["map_id"] for r in parsed.rejects.collect()] == [2]


def test_export_with_null_value_or_time_out_of_range(spark):
    line = lambda values, times: json.dumps({"metric": {"__name__": "m"}, "values": values, "timestamps": times})
    lines = [(1, "s", NOW, line([1, 2], [1000, 2000])), (2, "s", NOW, line([1, None], [1000, 2000])), (3, "s", NOW, line([1], [1_770_000_000_000_000_000]))]
    sites = spark.createDataFrame([("s", "UTC")], "site_id string, store_time_zone string")
    parsed = parse_export_lines(spark.createDataFrame(lines, "line_id long, site_id string, polled_at timestamp, line string"), sites)
    assert sorted((r["line_id"], r["ts_ns"]) for r in parsed.rows.collect()) == [(1, 10**9), (1, 2 * 10**9)]
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [2, 3]


def test_scrape_with_time_out_of_range(spark):
    body = 'm{a="1"} 1 1000\nm{a="2"} 2 1770000000000000000\n'
    parsed = parse_scrapes(spark.createDataFrame([(1, "a", NOW, body)], "scrape_id long, agent string, scraped_at timestamp, body string"))
    assert [(r["value"], r["ts_ns"]) for r in parsed.rows.collect()] == [(1.0, 10**9)]
    assert [r["reason"] for r in parsed.rejects.collect()] == ["time out of range"]


def test_second_delivery_keeps_the_first(spark, tmp_path):
    batch = lambda *rows: spark.createDataFrame(rows, "facility string, batch_no int, line string")
    for delivery in (batch(("f1", 1, "a")), batch(("f2", 1, "b")), batch(("f2", 1, "b"))):
        write_batches(delivery, str(tmp_path / "store"), "facility")
    assert sorted((r["bucket"], r["value"]) for r in spark.read.text(str(tmp_path / "store")).collect()) == [("f1", "a"), ("f2", "b")]


def test_clocks_in_the_wrong_unit_stop_nothing(spark, tmp_path):
    clocks = ["1773619200", "1773619200000", "99999999999999999999", "1773619230"]
    polls = [(i, "s", NOW + dt.timedelta(seconds=i), json.dumps({"result": [{"key_": "p_Office_Power", "lastclock": c, "lastvalue": "5"}]})) for i, c in enumerate(clocks)]
    spark.createDataFrame(polls, "poll_id long, site_id string, polled_at timestamp, response string").write.parquet(str(tmp_path / "facility_polls.parquet"))
    spark.createDataFrame([("s", "NL", "f", "p")], "site_id string, country_code string, facility_id string, item_prefix string").write.parquet(str(tmp_path / "sites.parquet"))
    parsed = facility_power_parsed(spark, str(tmp_path))
    assert sorted(r["ts_ns"] for r in parsed.rows.collect()) == [1773619200 * 10**9, 1773619230 * 10**9]
    assert sorted(r["poll_id"] for r in parsed.rejects.collect()) == [1, 2]


def test_absurd_readings_stop_nothing(spark, tmp_path):
    gpu = "nvidia_smi,index={},server_id=s,uuid=u{} power_draw={} {}"
    lines = [gpu.format(i, i, watts, t) for t in (0, 10**9) for i, watts in enumerate(("1e30", "2.5", "0.5"))]
    rows = [(i, "a", NOW, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "offset long, agent string, received_at timestamp, line string").write.parquet(str(tmp_path / "agent_lines.parquet"))
    assert [r["gpu_energy_consumption_joules"] for r in gpu_energy_joules(spark, str(tmp_path)).collect()] == [pytest.approx(1e30)]
    assert _combine_value({"0": 1e30, "1": 2.5}, "sum") == 1e30
