"""Ordered time-series linking: predecessor and successor of every point.

Every interval computation in the library (counter deltas, rates, busy
fractions, joules, kWh) needs each point next to its neighbour in the
series. A plain ``lag`` over ``Window.partitionBy(series)`` puts a whole
series into one task, which breaks when one series is very long or one
key holds a large share of all rows. ``link_series`` instead partitions by
``(series, time bucket)``:

1. one shuffle on ``(series, bucket)``; inside each bucket a window keeps
   the first row per time (by a preference order) and takes ``lag`` and
   ``lead``; every row except a bucket's first and last is then complete;
2. the first and last rows of every bucket (two per series and bucket, a
   tiny fraction of the data) are linked across buckets with a second
   window over the series alone;
3. both parts are unioned; the big side is never joined or reshuffled.

The result equals a global per-series window, and a hot series is spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_DAY, floor_to

SERIES = "_series"
BUCKET = "_bucket"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_series(df: DataFrame, keys: Sequence, ts: str = "ts_ns",
                bucket_ns: int = NS_PER_DAY) -> DataFrame:
    """Add the packed series key and the time bucket used for partitioning.

    Keys are packed into one struct so that NULL key values form their own
    series. Callers that run several steps per series may add these columns
    and ``repartition(SERIES, BUCKET)`` once; later steps then reuse it.
    """
    return (df.withColumn(SERIES, F.struct(*[_col(k) for k in keys]))
              .withColumn(BUCKET, floor_to(F.col(ts), bucket_ns)))


def prepared(df: DataFrame, keys: Sequence, ts: str = "ts_ns", bucket_ns: int = NS_PER_DAY,
             tasks: int | None = None) -> DataFrame:
    """``with_series`` plus one shuffle on (series, bucket) for reuse.

    Sorting a task's share takes memory. Without ``tasks`` the session's
    shuffle partitions set the share, and adaptive execution may join them by
    their compressed size; pass a number that grows with the input to bound it.
    """
    d = with_series(df, keys, ts, bucket_ns)
    return d.repartition(SERIES, BUCKET) if tasks is None else d.repartition(tasks, SERIES, BUCKET)


def _ensure_series(df: DataFrame, keys: Sequence, ts: str, bucket_ns: int) -> DataFrame:
    if SERIES in df.columns and BUCKET in df.columns:
        return df
    return with_series(df, keys, ts, bucket_ns)


def first_per_time(df: DataFrame, keys: Sequence, ts: str = "ts_ns",
                   prefer: Sequence[Column] = (), bucket_ns: int = NS_PER_DAY) -> DataFrame:
    """Keep one row per series and time: the first in ``prefer`` order."""
    d = _ensure_series(df, keys, ts, bucket_ns)
    w = Window.partitionBy(SERIES, BUCKET).orderBy(F.col(ts), *prefer)
    d = d.withColumn("_pts", F.lag(ts).over(w))
    return d.filter(F.col("_pts").isNull() | (F.col("_pts") != F.col(ts))).drop("_pts", SERIES, BUCKET)


def link_series(df: DataFrame, keys: Sequence, ts: str = "ts_ns",
                carry: Sequence[str] = (), prefer: Sequence[Column] = (),
                dedupe_by: Sequence = (),
                previous: bool = True, following: bool = False,
                dedupe: bool = True, bucket_ns: int = NS_PER_DAY,
                prev_prefix: str = "prev_", next_prefix: str = "next_") -> DataFrame:
    """Attach the neighbouring points of each point of its series.

    ``keys`` identify a series, ``ts`` orders it (ties broken by
    ``dedupe_by`` then ``prefer``). With ``dedupe`` only the first row of
    each time (of each time and ``dedupe_by`` value, when given) survives,
    and neighbours are taken among survivors. ``carry`` columns of the
    neighbours are added as ``prev_<name>`` / ``next_<name>`` together with
    ``prev_<ts>`` / ``next_<ts>``; they are NULL at the series' ends.
    """
    d = _ensure_series(df, keys, ts, bucket_ns)
    ident = [F.col(ts), *[_col(c) for c in dedupe_by]]
    order = [*ident, *prefer]
    w = Window.partitionBy(SERIES, BUCKET).orderBy(*order)
    if dedupe:
        same = F.struct(*[c.alias(f"_i{i}") for i, c in enumerate(ident)])
        d = d.withColumn("_id", same).withColumn("_pid", F.lag("_id").over(w))
        d = d.filter(F.col("_pid").isNull() | (F.col("_pid") != F.col("_id"))).drop("_pid", "_id")
    fields = [ts, *carry]
    d = (d.withColumn("_pt", F.struct(*[F.col(c).alias(c) for c in fields]))
          .withColumn("_prev_in", F.lag("_pt").over(w))
          .withColumn("_next_in", F.lead("_pt").over(w)))

    edge = F.col("_prev_in").isNull() | F.col("_next_in").isNull()
    inner = d.filter(~edge).withColumn("_prev", F.col("_prev_in")).withColumn("_next", F.col("_next_in"))
    wb = Window.partitionBy(SERIES).orderBy(*order)
    boundary = (d.filter(edge)
                 .withColumn("_prev", F.coalesce(F.col("_prev_in"), F.lag("_pt").over(wb)))
                 .withColumn("_next", F.coalesce(F.col("_next_in"), F.lead("_pt").over(wb))))
    linked = inner.unionByName(boundary)

    out = []
    if previous:
        out += [F.col("_prev")[c].alias(prev_prefix + c) for c in fields]
    if following:
        out += [F.col("_next")[c].alias(next_prefix + c) for c in fields]
    drop = {"_pt", "_prev_in", "_next_in", "_prev", "_next", SERIES, BUCKET}
    keep = [c for c in linked.columns if c not in drop]
    return linked.select(*keep, *out)


def running_max_before(df: DataFrame, keys: Sequence, order: Sequence[Column], value: str,
                       bucket: Column, out: str = "max_before") -> DataFrame:
    """Max of ``value`` over all earlier rows of the series (NULL for the first).

    Rows are ordered by ``order`` (a total order within the series);
    ``bucket`` must be a non-decreasing function of that order (for example
    the day of the arrival time). Each bucket is processed in its own task;
    a tiny per-bucket summary carries the maximum of all earlier buckets.
    """
    d = df.withColumn(SERIES, F.struct(*[_col(k) for k in keys])).withColumn(BUCKET, bucket)
    w = Window.partitionBy(SERIES, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(w))
    summary = d.groupBy(SERIES, BUCKET).agg(F.max(value).alias("_bmax"))
    ws = Window.partitionBy(SERIES).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(F.col(SERIES).alias("_s2"), F.col(BUCKET).alias("_b2"),
                             F.max("_bmax").over(ws).alias("_before"))
    d = d.join(summary, (F.col(SERIES) == F.col("_s2")) & (F.col(BUCKET) == F.col("_b2")), "left")
    d = d.withColumn(out, F.greatest(F.col("_in"), F.col("_before")))
    return d.drop("_in", "_before", "_s2", "_b2", SERIES, BUCKET)


def running_total(df: DataFrame, keys: Sequence, step: str, out: str, ts: str = "ts_ns",
                  bucket_ns: int = NS_PER_DAY) -> DataFrame:
    """Sum of ``step`` over all points of the series up to each point.

    Steps must not be negative, and a series has one row per time. Each
    bucket adds up its own steps; one row per series and bucket carries what
    earlier buckets reached, so no task holds a whole series. The carried sum
    is the last total of the bucket before, so totals never fall.
    """
    d = _ensure_series(df, keys, ts, bucket_ns)
    w = Window.partitionBy(SERIES, BUCKET).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_own", F.sum(step).over(w))
    ws = Window.partitionBy(SERIES).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = d.groupBy(SERIES, BUCKET).agg(F.max("_own").alias("_reached")).select(
        F.col(SERIES).alias("_s2"), F.col(BUCKET).alias("_b2"), F.coalesce(F.sum("_reached").over(ws), F.lit(0.0)).alias("_before"))
    d = d.join(carried, (F.col(SERIES) == F.col("_s2")) & (F.col(BUCKET) == F.col("_b2")))
    return d.withColumn(out, F.col("_before") + F.col("_own")).drop("_own", "_before", "_s2", "_b2", SERIES, BUCKET)
