"""One table of all unreadable input: planted faults by hand, landed lines against brute force. The corrupted rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from tests.brute_force import LINE, points, table
from voltaic.plans.rejects import rejected_inputs

NOW = dt.datetime(2026, 3, 16, 12)
SAMPLES = '# HELP m\nm{a="1"} 1\n\nm{a=1} 2\nm NaN 1000\nm +Inf x\nm'
ITEMS = [{"key_": "a", "lastclock": "1", "lastvalue": "1e3"}, {"key_": "b", "lastclock": "1", "lastvalue": "n/a"}, 5, None, {"lastclock": "1", "lastvalue": "2"},
         {"key_": "c", "lastclock": "1.5", "lastvalue": "2"}, {"key_": {"x": 1}, "lastclock": 7, "lastvalue": 2.5}]
HISTORY = [{"datetime": "2026-03-16T00:00:00.000Z", "carbonIntensity": None}, {"datetime": "yesterday"}, {"carbonIntensity": "text"}, {"datetime": "2026-13-01T00:00Z"}, {"datetime": "2026-03-16T01:00+01:00"}]
TABLES = {
    "agent_lines": ("offset long, agent string, received_at timestamp, line string", ["m,a=b x=1 5", "", "# c", " ", "m  x=1 5", "m x=1,x=2 5", "m,a=1,a=2 x=1 5", "m x=abc 5", "m x=t,y=\"q r\" 5", "m x=1", "m x=1e3i 5"]),
    "export_lines": ("line_id long, site_id string, polled_at timestamp, line string", [json.dumps(x) for x in (
        {"metric": {"__name__": "m"}, "values": [1, 2.5], "timestamps": [1, 2]}, {"metric": {"i": "m"}, "values": [1], "timestamps": [1]}, {"metric": {"__name__": "m"}, "values": [1], "timestamps": [1, 2]},
        {"metric": {"__name__": "m"}, "values": ["x"], "timestamps": [1]}, {"metric": {"__name__": "m"}, "values": [1], "timestamps": [1.5]}, {"metric": {"__name__": "m"}, "values": [], "timestamps": []})] + ["  ", '{"metric"']),
    "metric_scrapes": ("scrape_id long, agent string, scraped_at timestamp, body string", [SAMPLES, ""]),
    "container_listings": ("listing_id long, agent string, listed_at timestamp, body string", ['{"containers": []}', '{"containers": {}}', "{}", "oops", '{"containers": [5]}']),
    "server_maps": ("map_id long, site_id string, published_at timestamp, body string", ['{"a": "b"}', '{"a": 1}', "[]", "{}", '{"a": "b"']),
    "facility_polls": ("poll_id long, site_id string, polled_at timestamp, response string", [json.dumps({"result": ITEMS}), '{"error": 1}', '{"result": "x"}', ""]),
    "grid_responses": ("response_id long, site_id string, polled_at timestamp, body string", [json.dumps({"history": HISTORY}), '{"zone": "x"}', '{"history": []}']),
}
EXPECTED = {
    "agent_lines": [(3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (9, 0), (10, 0)], "export_lines": [(1, 0), (2, 0), (3, 0), (4, 0), (7, 0)], "metric_scrapes": [(0, 2), (0, 4), (0, 5)],
    "container_listings": [(1, 0), (2, 0), (3, 0)], "server_maps": [(1, 0), (2, 0), (4, 0)], "facility_polls": [(0, 2), (0, 3), (0, 4), (0, 5), (0, 6), (1, 0), (2, 0), (3, 0)], "grid_responses": [(0, 2), (0, 3), (0, 4), (1, 0)],
}


def test_every_bad_piece_is_found_beside_good_ones(spark, tmp_path):
    for name, (schema, payloads) in TABLES.items():
        rows = [(i, "s", NOW, p) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("s", "UTC")], "site_id string, store_time_zone string").write.parquet(f"{tmp_path}/sites.parquet")
    found = rejected_inputs(spark, str(tmp_path), str(tmp_path / "rejects")).collect()
    assert {name: sorted((r["row_id"], r["part"]) for r in found if r["source"] == name) for name in TABLES} == EXPECTED
    assert all(r["reason"] and r["payload"] is not None for r in found) and (tmp_path / "rejects" / "_SUCCESS").exists()


def test_landed_agent_lines(spark, sf01):
    good = {p[0] for p in points(sf01)}
    bad = {r["offset"] for r in table(sf01, "agent_lines") if r["line"] and r["line"][0] != "#" and r["offset"] not in good}
    found = rejected_inputs(spark, sf01).filter("source = 'agent_lines'").collect()
    assert {r["row_id"] for r in found} == bad and len(found) == len(bad) > 0 and not any(LINE.fullmatch(r["payload"]) for r in found)
