"""Suppression of unchanged repeats, compared with the last *emitted* point.

A point is emitted when it is its series' first, when its value differs
from the last emitted point's, or when at least ``interval`` has passed
since that emission. Because the comparison is with the last emitted point
(not the previous one), the rule is a recursion; it is made parallel in
three steps:

* A *run* is a stretch of consecutive points with the same value (found
  with ``link_series``). The first point of every run is always emitted,
  so runs are independent; inside a run emission is the greedy chain "next
  point at least ``interval`` after the last emitted one".
* Only the leading stretch of a (series, day) bucket, which continues a run
  from earlier days, depends on the past, and only through one number: the
  last emitted time before the bucket. Every entry time maps to one of a few
  candidate first emissions (the points of the bucket's first ``interval``),
  so a first pass records the exit time for each candidate.
* A walk over the per-day summaries of each series (one small row per day)
  resolves the real entry time of every bucket; a second pass over the
  buckets then marks the emitted points.

All passes read sorted partitions as a stream of Arrow batches. A task holds
one batch and the bucket that it cuts, however long a run or a series is and
however many series share a partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_DAY, NS_PER_S, floor_to
from voltaic.operators.series import link_series
from voltaic.session import ship_code

SK = "_sk"
BK = "_bk"
SUMMARY_SCHEMA = f"{SK} string, {BK} long, lead_ts array<long>, lead_exit array<long>, tail_exit long"
ENTRY_SCHEMA = f"{SK} string, {BK} long, _entry long"


def _bucket_starts(table: pa.Table) -> np.ndarray:
    """Row numbers at which a new (series, day) bucket begins."""
    new = np.ones(len(table), dtype=bool)
    if len(table) > 1:
        differs = [pc.not_equal(table[c].slice(1), table[c].slice(0, len(table) - 1)) for c in (SK, BK)]
        new[1:] = pc.or_(*differs).to_numpy()
    return np.flatnonzero(new)


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket is cut in two."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        cut = int(_bucket_starts(table)[-1])
        if held and cut == 0:
            ends = pa.concat_tables([held[-1].slice(len(held[-1]) - 1), table.slice(0, 1)])
            if len(_bucket_starts(ends)) == 2:
                yield pa.concat_tables(held).combine_chunks()
                held = []
        elif cut:
            yield pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held).combine_chunks()


class _Runs:
    """The buckets of a table and, for every point, the next emission of its run."""

    def __init__(self, table: pa.Table, gap: int, bucket_ns: int):
        n = len(table)
        self.first = _bucket_starts(table)
        self.end = np.append(self.first[1:], n)
        bucket = np.repeat(np.arange(len(self.first)), self.end - self.first)
        # One ascending clock for all buckets, so that one search serves them all.
        self.clock = table["_t"].to_numpy() - table[BK].to_numpy() + bucket * (bucket_ns + gap)
        self.starts = table["_start"].to_numpy()
        opens = self.starts.copy()
        opens[self.first] = True
        run_first = np.flatnonzero(opens)
        run_end = np.append(run_first[1:], n)
        self.run_end = np.repeat(run_end, run_end - run_first)
        self.following = np.searchsorted(self.clock, self.clock + gap)
        self.lead = ~self.starts[self.first]
        self.lead_end = self.run_end[self.first]


def _summarize(gap: int, bucket_ns: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            r = _Runs(table, gap, bucket_ns)
            last = np.where(r.following < r.run_end, r.following, np.arange(len(table)))
            while not np.array_equal(further := last[last], last):
                last = further
            t = table["_t"].to_numpy()
            base = np.arange(len(r.first)) * (bucket_ns + gap)
            upto = np.minimum(np.searchsorted(r.clock, base + gap) + 1, r.lead_end)
            spans = [slice(a, b) if lead else slice(0, 0) for a, b, lead in zip(r.first, upto, r.lead)]
            heads = np.flatnonzero(r.starts)
            at = np.searchsorted(heads, r.end) - 1  # the last run that starts in each bucket
            tail = [int(t[last[heads[i]]]) if i >= 0 and heads[i] >= a else None for i, a in zip(at, r.first)]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_pydict({
                SK: table[SK].take(pa.array(r.first)).combine_chunks(),
                BK: pa.array(table[BK].to_numpy()[r.first]),
                "lead_ts": pa.array([t[s] for s in spans], longs),
                "lead_exit": pa.array([t[last[s]] for s in spans], longs),
                "tail_exit": pa.array(tail, pa.int64()),
            })
    return run


def _entries(gap: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series, emitted = None, None
        for batch in batches:
            entries = []
            for day in batch.to_pylist():
                if day[SK] != series:
                    series, emitted = day[SK], None
                entries.append(emitted)
                if day["lead_ts"] and emitted is not None:
                    candidate = int(np.searchsorted(day["lead_ts"], emitted + gap))
                    if candidate < len(day["lead_ts"]):
                        emitted = day["lead_exit"][candidate]
                if day["tail_exit"] is not None:
                    emitted = day["tail_exit"]
            yield pa.RecordBatch.from_pydict({SK: batch.column(SK), BK: batch.column(BK),
                                              "_entry": pa.array(entries, pa.int64())})
    return run


def _emit(gap: int, bucket_ns: int, columns: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            # Each bucket begins with its entry row, which has no point.
            marks = _bucket_starts(table)
            entry = table["_entry"].take(pa.array(marks))
            known = entry.is_valid().to_numpy()
            entry = entry.fill_null(0).to_numpy()
            table = table.filter(table["_t"].is_valid()).combine_chunks()
            r = _Runs(table, gap, bucket_ns)
            base = np.arange(len(r.first)) * (bucket_ns + gap) - table[BK].to_numpy()[r.first]
            resumed = np.where(known, np.searchsorted(r.clock, np.where(known, entry + gap + base, 0)), r.first)
            resumed = np.maximum(resumed, r.first)
            keep = r.starts.copy()
            now = np.concatenate([np.flatnonzero(r.starts), resumed[r.lead & (resumed < r.lead_end)]])
            while len(now):
                keep[now] = True
                now = r.following[now][r.following[now] < r.run_end[now]]
            yield from table.select(columns).filter(pa.array(keep)).to_batches()
    return run


def suppress_unchanged(df: DataFrame, keys: Sequence, value: Column, ts: str = "ts_ns",
                       prefer: Sequence[Column] = (), interval_s: int = 600,
                       bucket_ns: int = NS_PER_DAY) -> DataFrame:
    """Rows of ``df`` that survive suppression of unchanged repeats.

    ``df`` may hold several rows per series and time; the first by
    ``prefer`` is the point. ``value`` is the compared content (any
    comparable expression, e.g. a number or a sorted array of fields).
    Returns the emitted points with the columns of ``df``.
    """
    ship_code()
    gap = interval_s * NS_PER_S
    cols = list(df.columns)
    d = df.withColumn("_v", value)
    linked = link_series(d, keys, ts=ts, carry=["_v"], prefer=prefer, previous=True, following=True,
                         bucket_ns=bucket_ns)
    start = F.col("prev_" + ts).isNull() | ~F.col("prev__v").eqNullSafe(F.col("_v"))
    continues = F.col("next_" + ts).isNotNull() & F.col("next__v").eqNullSafe(F.col("_v"))
    linked = linked.withColumn("_start", start).withColumn("_cont", continues)
    # A run of one point is always emitted; only longer runs need the chain.
    single = linked.filter(F.col("_start") & ~F.col("_cont")).select(*cols)
    rows = (linked.filter(~F.col("_start") | F.col("_cont"))
                  .withColumn(SK, F.to_json(F.struct(*[(F.col(k) if isinstance(k, str) else k) for k in keys])))
                  .withColumn(BK, floor_to(F.col(ts), bucket_ns))
                  .withColumn("_t", F.col(ts))
                  .select(*cols, SK, BK, "_t", "_start"))

    by_time = lambda d: d.repartition(SK, BK).sortWithinPartitions(SK, BK, F.col("_t").asc_nulls_first())
    summaries = by_time(rows).mapInArrow(_summarize(gap, bucket_ns), SUMMARY_SCHEMA)
    entries = summaries.repartition(SK).sortWithinPartitions(SK, BK).mapInArrow(_entries(gap), ENTRY_SCHEMA)
    chained = by_time(rows.unionByName(entries, allowMissingColumns=True)).mapInArrow(
        _emit(gap, bucket_ns, cols), df.schema)
    return single.unionByName(chained)
