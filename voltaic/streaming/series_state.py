"""Exact ordered processing of series that arrive out of order.

Points reach the state function unsorted and possibly late. Per series the
state keeps the greatest time seen, a buffer of pending points and the last
released point. A point more than ``late_ns`` behind the greatest time
already seen in its series is dropped and counted. A buffered point is
released once it is more than ``late_ns`` behind that greatest time: no
point that could still be accepted can precede it, so releasing in time
order gives exactly the result of a sequential pass over the accepted
points.

The watermark follows the clock by which rows land, never the times that
devices report: a device with a wrong clock affects its own series only. When
nothing has landed for a series for ``IDLE_MS``, its buffer is released; its
last point stays for ``FORGET_MS`` more, so that a series that resumes
continues where it stopped. Points that come after their place in the order
was released are dropped and counted like other late ones.

The emitted rows depend on the ``rule``:

* ``delta``    value minus previous value, at the later point;
* ``kwh``      later watts times whole-second interval, in kWh, guarded;
* ``busy``     one minus (value - previous) per elapsed second;
* ``guarded_delta`` delta, guarded by the interval rule;
* ``joules``   earlier watts times the gap to the next point;
* ``suppressed_rate`` unchanged repeats suppressed (600 s), then rate.

``combine`` optionally merges several readings of one time into the
point's value before the rule runs (GPUs summed, or CPU packages with both
package and DRAM power summed).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from voltaic.functions.timeconv import NS_PER_DAY, NS_PER_S
from voltaic.plans.host import DECIMAL_LIMIT
from voltaic.session import ship_code

STATE_SCHEMA = T.StructType([T.StructField("s", T.StringType())])
MAX_GAP_S = 86_400
SUPPRESS_NS = 600 * NS_PER_S
IDLE_MS = 2 * 86_400_000
FORGET_MS = 30 * 86_400_000
PLACES = Decimal("1e-12")
# Columns that tell the readings of one time apart.
COMBINED_BY = {None: [], "sum": ["part"], "packages": ["part", "field"]}


def _exact_sum(values) -> float:
    """Sum that doesn't depend on the order of arrival and takes any reading.

    As in the batch jobs, usual readings are added as decimals of 12 places.
    """
    values = sorted(map(float, values))
    usual = [v for v in values if abs(v) < DECIMAL_LIMIT]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    total = Decimal(0)
    for v in usual:
        total = context.add(total, context.quantize(Decimal(repr(v)), PLACES))
    return float(total) if len(usual) == len(values) else float(total) + sum(v for v in values if not abs(v) < DECIMAL_LIMIT)


def output_schema(keys: Sequence[str]) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField("kind", T.StringType()), T.StructField("prev_ts_ns", T.LongType()),
               T.StructField("ts_ns", T.LongType()), T.StructField("next_ts_ns", T.LongType()),
               T.StructField("watts", T.DoubleType()), T.StructField("value", T.DoubleType())]
    return T.StructType(fields)


def _combine_value(parts: dict, combine: str | None):
    """Value of a released time from its buffered parts (None: skip the time)."""
    if combine is None:
        return parts["v"]
    if combine == "sum":
        return _exact_sum(parts.values())
    if combine == "packages":
        totals = [p["pkg"] + p["dram"] for p in parts.values() if "pkg" in p and "dram" in p]
        return _exact_sum(totals) if totals else None
    raise ValueError(combine)


def _emit(rule: str, st: dict, ts: int, v: float, out: list) -> None:
    """Advance the rule by one released point (time order)."""
    last = st.get("last")
    if rule == "suppressed_rate":
        kept = st.get("kept")
        if kept is not None and v == kept[1] and ts - kept[0] < SUPPRESS_NS:
            return
        if kept is not None:
            out.append(("row", kept[0], ts, None, None, (v - kept[1]) / ((ts - kept[0]) / 1e9)))
        st["kept"] = [ts, v]
        return
    if last is not None:
        p_ts, p_v = last
        if rule == "delta":
            out.append(("row", p_ts, ts, None, None, v - p_v))
        elif rule == "guarded_delta":
            dt = (ts - ts % NS_PER_S - (p_ts - p_ts % NS_PER_S)) / 1e9
            if dt != 0 and dt < MAX_GAP_S:
                out.append(("row", p_ts, ts, None, None, v - p_v))
        elif rule == "kwh":
            dt = (ts - ts % NS_PER_S - (p_ts - p_ts % NS_PER_S)) / 1e9
            if dt != 0 and dt < MAX_GAP_S:
                out.append(("row", p_ts, ts, None, v, ((dt / 3600.0) * v) / 1000.0))
        elif rule == "busy":
            out.append(("row", p_ts, ts, None, None, 1.0 - (v - p_v) / ((ts - p_ts) / 1e9)))
        elif rule == "joules":
            out.append(("row", None, p_ts, ts, p_v, p_v * (ts - p_ts) / 1e9))
        else:
            raise ValueError(rule)
    st["last"] = [ts, v]


def _release(rule: str, combine: str | None, st: dict, upto: int | None, out: list) -> None:
    """Release buffered times below ``upto`` (all when None) in time order."""
    buf = st["buf"]
    ready = sorted(t for t in map(int, buf) if upto is None or t < upto)
    for t in ready:
        value = _combine_value(buf.pop(str(t)), combine)
        st["released"] = t
        if value is not None:
            _emit(rule, st, t, value, out)


def _accept(st: dict, ts: int, value: float, part=None, field=None) -> None:
    """Buffer a point; the first one to arrive for a time (and part, and field) counts."""
    st["max"] = ts if st["max"] is None else max(st["max"], ts)
    if part is None:
        st["buf"].setdefault(str(ts), {"v": value})
    elif field is None:
        st["buf"].setdefault(str(ts), {}).setdefault(part, value)
    else:
        st["buf"].setdefault(str(ts), {}).setdefault(part, {}).setdefault(field, value)


# Most calls bring a few points of one of very many series, so the time of a
# call counts: rows are taken from and put into data frames column by column.

def _arrived(pdfs: Iterator[pd.DataFrame], arrival: Sequence[str], text: Sequence[str]) -> tuple[Iterator[tuple], int]:
    """Points ``(ts, value, *text)`` in order of arrival, and when the last one landed."""
    frames = list(pdfs)
    rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    order = np.lexsort([rows[c].to_numpy() for c in reversed(arrival)])
    column = lambda name: rows[name].to_numpy()[order].tolist()
    return zip(column("ts_ns"), column("value"), *[map(str, column(c)) for c in text]), int(rows["landed_ms"].to_numpy().max())


def _frame(keys: Sequence[str], key: tuple, out: list) -> pd.DataFrame:
    """Output rows of one series with the schema of ``output_schema``."""
    kind, *times, watts, value = zip(*out)
    longs = lambda column: pd.arrays.IntegerArray(np.array([t or 0 for t in column], np.int64), np.array([t is None for t in column]))
    return pd.DataFrame({k: [v] * len(out) for k, v in zip(keys, key)} | {"kind": kind}
                        | dict(zip(("prev_ts_ns", "ts_ns", "next_ts_ns"), map(longs, times)))
                        | {"watts": np.array(watts, float), "value": np.array(value, float)})


def series_state_function(keys: Sequence[str], rule: str, combine: str | None, arrival: Sequence[str],
                          late_ns: int, idle_ms: int):
    text = COMBINED_BY[combine]

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        st = json.loads(state.get[0]) if state.exists else {"max": None, "released": None, "last": None, "buf": {}}
        out: list = []
        if state.hasTimedOut and not st["buf"]:
            state.remove()
        elif state.hasTimedOut:
            _release(rule, combine, st, None, out)
            state.update((json.dumps(st),))
            state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + FORGET_MS)
        else:
            points, landed_ms = _arrived(pdfs, arrival, text)
            dropped = 0
            for point in points:
                late = st["max"] is not None and point[0] < st["max"] - late_ns
                if late or (st["released"] is not None and point[0] <= st["released"]):
                    dropped += 1
                else:
                    _accept(st, *point)
            if dropped:
                out.append(("dropped", None, None, None, None, float(dropped)))
            _release(rule, combine, st, st["max"] - late_ns, out)
            state.update((json.dumps(st),))
            state.setTimeoutTimestamp(landed_ms + idle_ms)
        if out:
            yield _frame(keys, key, out)
    return fn


def ordered_series(stream: DataFrame, keys: Sequence[str], rule: str, arrival: Sequence[str], landed: str,
                   combine: str | None = None, late_ns: int = NS_PER_DAY, idle_ms: int = IDLE_MS,
                   watermark_delay: str = "1 hour") -> DataFrame:
    """Run ``rule`` over each series of ``stream`` (see the module docs).

    ``stream`` needs ``keys``, ``ts_ns``, ``value``, the ``arrival`` order
    columns, the time ``landed`` at which a row was received and, with
    ``combine``, ``part`` (and ``field`` for packages). Output: keys, ``kind``
    (``row`` or ``dropped``), interval columns and ``value``.

    A row counts as landed no earlier than its micro-batch starts, so Spark
    never takes one for late, however old it is; ``watermark_delay`` covers
    steps of the cluster's clock. After an outage longer than ``idle_ms``,
    raise that until the backlog is read.
    """
    ship_code()
    timed = (stream.withColumn("_landed", F.greatest(F.col(landed), F.current_timestamp()))
             .withColumn("landed_ms", F.unix_millis("_landed"))
             .select(*dict.fromkeys([*keys, "ts_ns", "value", *arrival, *COMBINED_BY[combine], "_landed", "landed_ms"]))
             .withWatermark("_landed", watermark_delay))
    fn = series_state_function(list(keys), rule, combine, list(arrival), late_ns, idle_ms)
    return timed.groupBy(*keys).applyInPandasWithState(fn, output_schema(keys), STATE_SCHEMA, "append",
                                                       "EventTimeTimeout")
