"""Interval operators on samples: previous values, counter deltas, rates,
busy fractions, energy, sums and latest values.

Samples carry ``measurement, tags, field, value, ts_ns`` and a tie-break
``seq`` (landing order). ``key_tags`` name the tags that, with measurement
and field, identify a series. All operators use ``link_series``, so a long
series is spread over (series, day) tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_S, seconds_between, whole_seconds_between
from voltaic.operators.dedupe import pick
from voltaic.operators.series import link_series, running_max_before
from voltaic.operators.transforms import valid_intervals

# The earlier processor multiplied watt-hours by the joules in a kWh.
COMPAT_JOULES_PER_WATT_HOUR = 3_600_000.0


def series_keys(key_tags: Sequence[str] = ()) -> list:
    return [F.col("measurement"), F.col("field"), *[F.col("tags")[k].alias(k) for k in key_tags]]


def with_previous(df: DataFrame, keys: Sequence, dedupe: bool = False) -> DataFrame:
    """Add ``prev_ts_ns`` and ``prev_value`` of each series (ordered by time, then ``seq``)."""
    return link_series(df, keys, carry=["value"], prefer=[F.col("seq").asc()], dedupe=dedupe)


def counter_delta(df: DataFrame, key_tags: Sequence[str] = ()) -> DataFrame:
    """``v - p`` with the current tags and time; the first point yields
    nothing; resets give negative values; no gap limit."""
    d = with_previous(df, series_keys(key_tags)).filter(F.col("prev_ts_ns").isNotNull())
    return d.withColumn("value", F.col("value") - F.col("prev_value"))


def counter_rate(df: DataFrame, key_tags: Sequence[str] = ()) -> DataFrame:
    """``(v - p) / dt`` in fractional seconds; of points sharing a time only the first counts."""
    d = with_previous(df, series_keys(key_tags), dedupe=True).filter(F.col("prev_ts_ns").isNotNull())
    return d.withColumn("value", (F.col("value") - F.col("prev_value")) / seconds_between("ts_ns", "prev_ts_ns"))


def counter_complement(df: DataFrame, key_tags: Sequence[str] = (), ratio: bool = True) -> DataFrame:
    """``1 - (v - p) / dt``: idle seconds to a busy fraction (unclamped).
    Without ``ratio`` the divisor is 1."""
    d = with_previous(df, series_keys(key_tags), dedupe=True).filter(F.col("prev_ts_ns").isNotNull())
    diff = F.col("value") - F.col("prev_value")
    if ratio:
        diff = diff / seconds_between("ts_ns", "prev_ts_ns")
    return d.withColumn("value", F.lit(1.0) - diff)


def energy_joules(df: DataFrame, keys: Sequence, compat: bool = False) -> DataFrame:
    """Earlier watts times the gap to the next point, stamped at the earlier
    time. The last reading yields nothing; no gap limit. ``compat`` gives
    the earlier processor's 1,000-times-too-large figure."""
    d = link_series(df, keys, carry=["value"], prefer=[F.col("seq").asc()], previous=False, following=True)
    d = d.filter(F.col("next_ts_ns").isNotNull())
    span = F.col("next_ts_ns") - F.col("ts_ns")
    if compat:
        joules = F.col("value") * ((span / F.lit(float(NS_PER_S))) / F.lit(3600.0)) * F.lit(COMPAT_JOULES_PER_WATT_HOUR)
    else:
        joules = F.col("value") * span / F.lit(float(NS_PER_S))
    return d.withColumn("value", joules)


def energy_kwh(df: DataFrame, keys: Sequence, max_gap_s: int = 86_400) -> DataFrame:
    """Current watts over the whole-second interval since the previous point,
    in kWh, stamped at the current time; zero and day-long gaps dropped."""
    d = valid_intervals(with_previous(df, keys), max_gap_s)
    dt = whole_seconds_between("ts_ns", "prev_ts_ns")
    return d.withColumn("value", ((dt / F.lit(3600.0)) * F.col("value")) / F.lit(1000.0))


def skip_repeated_clock(items: DataFrame, keys: Sequence, order: Sequence[Column], time_col: str = "poll_ns") -> DataFrame:
    """Drop a reading whose clock equals the last emitted clock (an older clock passes).

    The last emitted clock always equals the previous reading's clock, so this
    is a comparison with the predecessor in poll order."""
    d = link_series(items, keys, ts=time_col, carry=["clock"], prefer=list(order), dedupe=False)
    return d.filter(F.col("prev_clock").isNull() | (F.col("prev_clock") != F.col("clock")))


def newer_than_seen(df: DataFrame, keys: Sequence, arrival: Sequence[Column], bucket: Column) -> DataFrame:
    """Keep a point only when its time is above every earlier arrival of its series."""
    r = running_max_before(df, keys, arrival, "ts_ns", bucket, out="_seen")
    return r.filter(F.col("_seen").isNull() | (F.col("ts_ns") > F.col("_seen"))).drop("_seen")


def hourly_rate(df: DataFrame, keys: Sequence, diff: bool = True, rate: bool = True) -> DataFrame:
    """Optionally difference consecutive values, then optionally divide by
    elapsed hours (watt-hours become average watts)."""
    d = with_previous(df, keys, dedupe=True).filter(F.col("prev_ts_ns").isNotNull())
    value = F.col("value") - F.col("prev_value") if diff else F.col("value")
    if rate:
        value = F.try_divide(value, (F.col("ts_ns") - F.col("prev_ts_ns")) / F.lit(3600.0 * NS_PER_S))
    return d.withColumn("value", value)


def exact_sum(col: str) -> Column:
    return F.sum(F.col(col).cast("decimal(38,12)")).cast("double")


def sum_across_devices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the values of all devices sharing keys and time (order-independent)."""
    return df.groupBy(*keys, "ts_ns").agg(exact_sum("value").alias("value"))


def sum_interval_deltas(df: DataFrame, group_tags: Sequence[str] | None = None, max_gap_s: int = 86_400) -> DataFrame:
    """``value - previous`` per series (full tag set), guarded, summed by
    (tags, previous time, time). With ``group_tags`` the sums combine series
    that share those tags."""
    entries = F.array_sort(F.map_entries("tags"))
    d = link_series(df, [F.col("measurement"), F.col("field"), entries], carry=["value"],
                    prefer=[F.col("seq").asc()], dedupe=False)
    d = valid_intervals(d, max_gap_s).withColumn("delta", F.col("value") - F.col("prev_value"))
    if group_tags is not None:
        d = d.withColumn("tags", F.map_filter("tags", lambda k, v: k.isin(list(group_tags))))
    d = d.withColumn("_entries", F.array_sort(F.map_entries("tags")))
    out = d.groupBy("measurement", "field", "_entries", "prev_ts_ns", "ts_ns").agg(exact_sum("delta").alias("value"))
    return out.withColumn("tags", F.map_from_entries("_entries")).drop("_entries")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest row per key by event time (then ``seq``)."""
    cols = [c for c in df.columns if c not in keys]
    return pick(df, keys, F.struct("ts_ns", "seq"), cols, largest=True)


def align_fields(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per keys and exact time, the first value of each of ``fields``; times
    where one is missing are skipped; the result's ``value`` is their sum."""
    firsts = [F.min(F.when(F.col("field") == f, F.struct("seq", "value")))["value"].alias(f"_{i}")
              for i, f in enumerate(fields)]
    g = df.groupBy(*keys, "ts_ns").agg(*firsts)
    complete = g.filter(" AND ".join(f"_{i} IS NOT NULL" for i in range(len(fields))))
    total = sum((F.col(f"_{i}") for i in range(1, len(fields))), F.col("_0"))
    return complete.select(*keys, "ts_ns", total.alias("value"))
