"""Run user logic over each ordered series (the processor extension point).

``apply_per_series`` hands a user function the points of one series and
day at a time, sorted by time, together with the series' most recent
points before that day as history, so logic that looks back a bounded
number of points (deltas, rates, change detection) sees exactly what it
would see in one sequential pass. Each call holds one series-day, never a
whole series.

``apply_with_state`` is for logic that must remember more than that: it
carries typed state along each series, in a stream and over a stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.timeconv import NS_PER_DAY, NS_PER_S, floor_to
from voltaic.session import ship_code

UserFunction = Callable[..., pd.DataFrame]


def apply_per_series(df: DataFrame, keys: Sequence[str], fn: UserFunction, schema: T.StructType | str,
                     ts: str = "ts_ns", history: int = 1, bucket_ns: int = NS_PER_DAY,
                     **constants) -> DataFrame:
    """Call ``fn(history_rows, rows, **constants)`` per series and day.

    ``rows`` are the day's points of one series sorted by ``ts``;
    ``history_rows`` are up to ``history`` latest points of the same series
    from its previous day with data (empty at the series start). ``fn``
    returns zero or more rows with the columns of ``schema``.
    """
    ship_code()
    cols = list(df.columns)
    d = (df.withColumn("_sk", F.to_json(F.struct(*[F.col(k) for k in keys])))
           .withColumn("_bk", floor_to(F.col(ts), bucket_ns)))
    buckets = d.select("_sk", "_bk").distinct()
    nxt = buckets.withColumn("_next", F.lead("_bk").over(Window.partitionBy("_sk").orderBy("_bk")))
    w = Window.partitionBy("_sk", "_bk").orderBy(F.col(ts).desc())
    tail = d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= history).drop("_rn")
    context = (tail.join(nxt, ["_sk", "_bk"]).filter(F.col("_next").isNotNull())
                   .withColumn("_bk", F.col("_next")).drop("_next").withColumn("_ctx", F.lit(True)))
    both = d.withColumn("_ctx", F.lit(False)).unionByName(context)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts, kind="stable")
        ctx = pdf[pdf["_ctx"]][cols].reset_index(drop=True)
        pts = pdf[~pdf["_ctx"]][cols].reset_index(drop=True)
        return fn(ctx, pts, **constants)

    return both.groupBy("_sk", "_bk").applyInPandas(run, schema)


def counter_diff(history: pd.DataFrame, rows: pd.DataFrame, ratio: bool = False, invert: bool = False,
                 value: str = "value", ts: str = "ts_ns", out_columns: Sequence[str] = ()) -> pd.DataFrame:
    """The classic counter processor as a user function: for every point with
    a predecessor, ``v - p``; with ``ratio`` divided by elapsed seconds;
    with ``invert`` subtracted from 1. The first point yields nothing."""
    seq = pd.concat([history.tail(1), rows], ignore_index=True)
    prev_v = seq[value].shift(1)
    prev_t = seq[ts].astype("Int64").shift(1)
    out = seq.iloc[len(history.tail(1)):].copy()
    out["prev_ts_ns"] = prev_t.iloc[len(history.tail(1)):]
    diff = out[value] - prev_v.iloc[len(history.tail(1)):]
    if ratio:
        diff = diff / ((out[ts].astype("Int64") - out["prev_ts_ns"]).astype("float64") / 1e9)
    if invert:
        diff = 1 - diff
    out[value] = diff
    out = out[out["prev_ts_ns"].notna()]
    out["prev_ts_ns"] = out["prev_ts_ns"].astype("int64")
    return out[list(out_columns)] if out_columns else out


def apply_with_state(df: DataFrame, keys: Sequence[str], fn: Callable[..., tuple[pd.DataFrame, tuple]], schema: str, state: str,
                     arrival: Sequence[str], **constants) -> DataFrame:
    """Run user logic whose state lasts for a series' whole life, on a stream or a stored table.

    ``fn(rows, state, **constants)`` gets the next rows of one series in
    ``arrival`` order and what it returned as state last time (None at first),
    a tuple with the columns that ``state`` declares. It returns rows with the
    columns of ``schema`` and the new state. How the rows of a series are cut
    into calls depends on how they arrive, so the result must not. On a stored
    table a task goes through its series in order and holds one batch of rows.
    """
    ship_code()
    keys, arrival = list(keys), list(arrival)
    plain = lambda values: tuple(v.item() if hasattr(v, "item") else v for v in values)
    if df.isStreaming:
        def update(key, frames, held):
            rows = pd.concat(list(frames), ignore_index=True).sort_values(arrival, kind="stable", ignore_index=True)
            out, new = fn(rows, held.get if held.exists else None, **constants)
            held.update(plain(new))
            yield out
        return df.groupBy(*keys).applyInPandasWithState(update, schema, state, "append", "NoTimeout")

    def run(frames):
        series, held = None, None
        for frame in frames:
            begins = frame["_series"].ne(frame["_series"].shift()).to_numpy().nonzero()[0].tolist()
            for begin, end in zip(begins, [*begins[1:], len(frame)]):
                rows = frame.iloc[begin:end]
                if rows["_series"].iloc[0] != series:
                    series, held = rows["_series"].iloc[0], None
                out, new = fn(rows.drop(columns="_series").reset_index(drop=True), held, **constants)
                held = plain(new)
                yield out
    named = df.withColumn("_series", F.to_json(F.struct(*keys)))
    return named.repartition("_series").sortWithinPartitions("_series", *arrival).mapInPandas(run, schema)


METER_STATE = "ts_ns long, watts double, total_kwh double"
METER_SCHEMA = "server_id string, kind string, ts_ns long, total_kwh double"


def energy_meter(rows: pd.DataFrame, state: tuple | None, max_gap_s: int = 86_400) -> tuple[pd.DataFrame, tuple]:
    """A running energy meter as user logic: ``total_kwh`` at each reading that is newer than all before it.

    Each reading holds until the next, unless ``max_gap_s`` or more lie
    between them. Older readings are dropped; a row of kind ``dropped`` has
    their number as ``ts_ns``.
    """
    times, watts = rows["ts_ns"].to_numpy(np.int64), rows["value"].to_numpy(float)
    last, power, total = state or (np.iinfo(np.int64).min, 0.0, 0.0)
    newest = np.maximum.accumulate(np.append(last, times))[:-1]
    counted = (times > newest) | (state is None) & (np.arange(len(times)) == 0)
    times, watts = times[counted], watts[counted]
    gaps = times - np.append(last, times)[:-1]  # a first reading has no gap that counts
    held = np.append(power, watts)[:-1]
    steps = np.where((gaps > 0) & (gaps < max_gap_s * NS_PER_S), held * (gaps / NS_PER_S) / 3_600_000, 0.0)
    if state is None:
        steps[:1] = 0.0
    totals = np.cumsum(np.append(total, steps))[1:]
    out = pd.DataFrame({"server_id": rows["server_id"].iloc[0], "kind": "row", "ts_ns": times, "total_kwh": totals})
    dropped = len(rows) - len(times)
    if dropped:
        out.loc[len(out)] = [rows["server_id"].iloc[0], "dropped", dropped, None]
    return out, (times[-1], watts[-1], totals[-1]) if len(times) else state
