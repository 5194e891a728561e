"""Daily facility reports and restated emissions against brute force."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.brute_force import table
from voltaic.plans import facility_reports

METERS = ("Total_Grid_Power", "Power_PV", "Total_IT_Power_Basic_Res")


def body(text) -> dict:
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}


def hourly_energy(root: str) -> dict:
    """kWh by (site, meter, hour)."""
    prefix = {r["site_id"]: r["item_prefix"] for r in table(root, "sites")}
    best: dict = defaultdict(dict)
    for r in table(root, "facility_polls"):
        for pos, item in enumerate(body(r["response"]).get("result") or []):
            for meter in METERS:
                clock, value = str(item.get("lastclock")), str(item.get("lastvalue"))
                if item.get("key_") == f"{prefix.get(r['site_id'])}_{meter}" and re.fullmatch(r"[-+]?\d+", clock) and re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", value):
                    readings, rank = best[r["site_id"], meter], (r["polled_at"], r["poll_id"], pos)
                    if int(clock) not in readings or rank > readings[int(clock)][0]:
                        readings[int(clock)] = (rank, float(value))
    hours: dict = defaultdict(float)
    for (site, meter), readings in best.items():
        clocks = sorted(readings)
        for a, b in zip(clocks, clocks[1:], strict=False):
            if b - a < 86_400 and a < 10**11:
                hours[site, meter, a // 3600] += readings[a][1] * (b - a) / 3.6e6
    return hours


def grid(root: str, key: str, in_time: bool = False) -> dict:
    """The last polled value by (site, hour), if wanted only of what was polled before the date ended."""
    best: dict = {}
    for r in table(root, "grid_responses"):
        for entry in body(r["body"]).get("history") or []:
            if entry.get(key) is not None:
                hour, polled = int(pd.Timestamp(entry["datetime"]).timestamp()) // 3600, pd.Timestamp(r["polled_at"])
                place, rank = (r["site_id"], hour), (polled, r["response_id"])
                if (not in_time or polled.timestamp() < (hour // 24 + 1) * 86_400) and (place not in best or rank > best[place][0]):
                    best[place] = (rank, entry[key])
    return {k: v for k, (_, v) in best.items()}


def by_day(rows) -> dict:
    return {(r["site_id"], r["date"]): tuple(r)[2:] for r in rows}


@pytest.fixture
def made_up(spark, tmp_path) -> str:
    """Three days of two sites, made up for this test: grid values arrive late, are revised, or are missing."""
    start, polls, grid_rows = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), [], []
    for i in range(300):
        at = start + dt.timedelta(minutes=13 * i + (1500 if i > 200 else 0))
        clock = int(at.timestamp()) - i % 3
        items = [{"key_": f"P{i % 2}_{m}", "lastclock": str(clock * (1000 if i % 50 == 7 else 1)), "lastvalue": "n/a" if i % 40 == 9 else str(1000.5 + i * k)} for k, m in enumerate(METERS)]
        polls.append((i, f"s{i % 2}", at, json.dumps({"result": items + items[:1] * (i % 5 == 0)}) if i % 30 else "not JSON"))
    for i in range(90):
        hour, key = start + dt.timedelta(hours=i), ("carbonIntensity", "renewablePercentage")[i % 2]
        for late, value in ((2, 100 + i), (30, 50 + i), (31, None)):
            history = [{"datetime": (hour - dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:00:00.000Z"), key: value and value + h} for h in range(3)]
            grid_rows.append((len(grid_rows), f"s{i // 2 % 2}", ("carbon-intensity", "power-breakdown")[i % 2], hour + dt.timedelta(hours=late), json.dumps({"history": history})))
    site = "site_id string, country_code string, facility_id string, item_prefix string"
    for name, rows, schema in (("sites", [("s0", "NL", "f0", "P0"), ("s1", "DE", None, "P1")], site), ("facility_polls", polls, "poll_id long, site_id string, polled_at timestamp, response string"),
                               ("grid_responses", grid_rows, "response_id long, site_id string, data_type string, polled_at timestamp, body string")):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def close(expected: dict) -> dict:
    return {k: tuple(v if v is None else pytest.approx(v, rel=1e-9, abs=1e-9) for v in row) for k, row in expected.items()}


def day(hour: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=hour // 24)


@pytest.mark.parametrize("scale", ["sf01", "odd", "made_up"])
def test_facility_report_daily(spark, request, scale):
    root = request.getfixturevalue(scale)
    carbon, renewable = grid(root, "carbonIntensity"), grid(root, "renewablePercentage")
    expected: dict = defaultdict(lambda: [None, None, None, 0.0, 0.0, 0.0])
    for (site, meter, hour), kwh in hourly_energy(root).items():
        row, i = expected[site, day(hour)], METERS.index(meter)
        row[i] = (row[i] or 0.0) + kwh
        if i == 0 and (site, hour) in carbon and (site, hour) in renewable:
            for j, amount in enumerate((1, carbon[site, hour], renewable[site, hour] / 100), 3):
                row[j] += kwh * amount
    assert by_day(facility_reports.facility_report_daily(spark, root).collect()) == close(expected)
    assert scale != "made_up" or sum(row[4] > 0 for row in expected.values()) > 3


@pytest.mark.parametrize("scale", ["sf01", "odd", "made_up"])
def test_emission_restatements(spark, request, scale):
    root = request.getfixturevalue(scale)
    known = grid(root, "carbonIntensity", in_time=True), grid(root, "carbonIntensity")
    expected: dict = defaultdict(lambda: [0.0] * 5)
    for (site, meter, hour), kwh in hourly_energy(root).items():
        if meter == METERS[0]:
            row = expected[site, day(hour)]
            row[0] += kwh
            for i, intensity in enumerate(known):
                if (site, hour) in intensity:
                    row[1 + 2 * i] += kwh
                    row[2 + 2 * i] += kwh * intensity[site, hour]
    assert by_day(facility_reports.emission_restatements(spark, root).collect()) == close(expected)
    assert scale != "made_up" or sum(0 < row[2] != row[4] for row in expected.values()) > 3
