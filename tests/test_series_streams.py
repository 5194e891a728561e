"""Series state of the streams: clocks that are wrong, late points, idle series, restarts."""

from __future__ import annotations

import cProfile
import datetime
import pstats

import pandas as pd
import pytest

from voltaic.functions.timeconv import NS_PER_S
from voltaic.session import fresh_path
from voltaic.streaming.io import read_landed, run, start_append
from voltaic.streaming.series_state import ordered_series, series_state_function

SCHEMA = "server string, ts_ns long, value double, n long, landed timestamp"
START, HOUR = 1_700_000_000 * NS_PER_S, 3600 * NS_PER_S
FAR = 4_102_444_800 * NS_PER_S


@pytest.fixture
def stream(spark):
    """Function that lands rows (server, time, value), runs the stream over them and returns all it wrote."""
    landing, sink, checkpoint = (fresh_path(spark, name) for name in ("landing", "sink", "checkpoint"))
    count = iter(range(10**6))

    def land(rows, idle_ms, landed=datetime.datetime(2023, 11, 15)):
        made = spark.createDataFrame([(s, t, float(v), next(count), landed) for s, t, v in rows], SCHEMA)
        made.coalesce(1).write.mode("append").parquet(landing)
        series = ordered_series(read_landed(spark, landing, made.schema), ["server"], "delta", ["n"], "landed",
                                idle_ms=idle_ms, watermark_delay="0 seconds")
        run(start_append(series, sink, checkpoint))
        return sorted((r.server, r.kind, r.value) for r in spark.read.parquet(sink).collect())

    return land


def test_far_future_time_affects_its_own_series_only(stream):
    day = 86_400_000
    stream([("good", START, 1), ("bad", START, 1), ("bad", FAR, 5)], day)
    got = stream([("good", START + HOUR, 3), ("bad", START + HOUR, 2), ("good", START + 30 * HOUR, 7)], day)
    assert got == [("bad", "dropped", 1.0), ("good", "row", 2.0)]


def test_idle_series_are_released_and_resume(stream):
    assert stream([("a", START, 1), ("a", START + HOUR, 4)], 1) == []
    released = stream([("b", START, 1)], 1)
    assert ("a", "row", 3.0) in released
    resumed = stream([("a", START + HOUR // 2, 2), ("a", START + 2 * HOUR, 9)], 1)
    assert ("a", "dropped", 1.0) in resumed
    assert ("a", "row", 5.0) in stream([("b", START + HOUR, 2)], 1)


class MemoryState:
    """State of one series outside a stream."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def test_many_small_series_cost_little_each():
    day = 24 * HOUR
    step = series_state_function(["server"], "joules", "sum", ["n"], day, 1000)
    rows = [(START + HOUR, 4.0, 2, "0", 7), (START, 9.0, 1, "0", 5), (START, 2.0, 0, "0", 5), (START, 3.0, 3, "1", 6), (START + 30 * HOUR, 1.0, 4, "0", 8)]
    frames = lambda: iter([pd.DataFrame(part, columns=["ts_ns", "value", "n", "part", "landed_ms"]) for part in (rows[:2], rows[2:])])
    (found,) = step(("a",), frames(), state := MemoryState())
    assert found[["server", "kind", "ts_ns", "next_ts_ns", "value"]].values.tolist() == [["a", "row", START, START + HOUR, 5.0 * 3600]]
    assert state.timeout == 1008
    one, profile = [next(frames())], cProfile.Profile()
    profile.runcall(lambda: list(step(("b",), iter(one), MemoryState())))
    assert pstats.Stats(profile).total_calls < 500
