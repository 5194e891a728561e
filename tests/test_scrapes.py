"""Scrape-page parsing on hand-written pages (made up for the test)."""

from __future__ import annotations

import datetime
import math
import re

from voltaic.sources.scrapes import parse_scrapes

PAGE = "\n".join([
    "# HELP c_total A counter.",
    "# TYPE c_total counter",
    'c_total{id="/a b",cpu="total"} 12.5 1704067200000',
    'c_total{id="/x\\"q\\\\n",cpu="cpu01",} 3e2',
    "",
    "# TYPE g gauge",
    "g NaN",
    "plain +Inf 5",
    'c_total{id="dup",id="dup2"} 1',
    "not a sample",
    "u{a=\"1\"} -Inf",
])


def test_page_samples_and_rejects(spark):
    scraped = datetime.datetime(2024, 1, 1, 0, 0, 30)
    df = spark.createDataFrame([(7, "agent-1", scraped, PAGE)], "scrape_id long, agent string, scraped_at timestamp, body string")
    parsed = parse_scrapes(df)
    rows = {r.sample_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 7]
    assert rows[1].measurement == "c_total" and rows[1].field == "counter" and rows[1].value == 12.5
    assert rows[1].tags == {"id": "/a b", "cpu": "total"} and rows[1].ts_ns == 1_704_067_200_000_000_000
    assert rows[2].tags["id"] == '/x"q\\n' and rows[2].value == 300.0
    assert rows[2].ts_ns == int(scraped.replace(tzinfo=datetime.timezone.utc).timestamp()) * 10**9
    assert rows[3].field == "gauge" and math.isnan(rows[3].value)
    assert rows[4].field == "value" and rows[4].value == math.inf and rows[4].ts_ns == 5_000_000
    assert rows[7].value == -math.inf
    rejects = {r.sample_no: r.reason for r in parsed.rejects.collect()}
    assert rejects == {5: "repeated label", 6: "not a sample line"}


def test_types_are_read_once_per_page(spark):
    pages = spark.createDataFrame([], "scrape_id long, agent string, scraped_at timestamp, body string")
    plan = parse_scrapes(pages).rows._jdf.queryExecution().analyzed().toString()
    per_line = plan[: plan.index("posexplode")]
    assert "regexp_extract_all(body" not in per_line


def test_pages_are_cut_into_lines_once(spark):
    scraped = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame([(7, "agent-1", scraped, PAGE)], "scrape_id long, agent string, scraped_at timestamp, body string")
    plan = parse_scrapes(df).rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"split\((?:replace\()?body", plan)) == 1


def test_line_ends_and_empty_pages(spark):
    scraped = datetime.datetime(2024, 1, 1)
    bodies = ["# TYPE a counter\r\na 1\r\n\r\nb 2\n", "", None, "# only a comment", "\r\na 3\r"]
    df = spark.createDataFrame([(i, "agent-1", scraped, b) for i, b in enumerate(bodies)],
                               "scrape_id long, agent string, scraped_at timestamp, body string")
    rows = parse_scrapes(df).rows.select("scrape_id", "sample_no", "measurement", "field", "value").collect()
    assert sorted(map(tuple, rows))[:2] == [(0, 1, "a", "counter", 1.0), (0, 2, "b", "value", 2.0)]
    assert {r.scrape_id for r in rows} <= {0, 4}
