"""First copies of rows in a stream that repeats some.

State is kept for groups of rows, not for single ones: per group the digests
of its rows and the time at which each last came. A group should hold rows
that arrive together, such as an hour of an agent's lines, so that a
micro-batch only touches the groups that it adds to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from voltaic.session import ship_code

DIGEST_BYTES = 16
SEEN_STATE = T.StructType([T.StructField("digests", T.BinaryType()), T.StructField("times_us", T.BinaryType())])


def first_copy_function(columns: Sequence[str], order: Sequence[str], within_us: int | None):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen: dict[bytes, int] = {}
        if state.exists:
            digests, times = state.get
            parts = (bytes(digests[i:i + DIGEST_BYTES]) for i in range(0, len(digests), DIGEST_BYTES))
            seen = dict(zip(parts, np.frombuffer(times, np.int64).tolist()))
        rows = pd.concat(list(pdfs), ignore_index=True)
        if order:
            rows = rows.sort_values(list(order), kind="stable")
        keep = []
        for digest, time in zip(rows["_digest"].map(bytes), rows["_time_us"].tolist()):
            last = seen.get(digest)
            keep.append(last is None or (within_us is not None and time - last > within_us))
            seen[digest] = time if last is None else max(last, time)
        times = np.fromiter(seen.values(), np.int64, len(seen))
        state.update((b"".join(seen), times.tobytes()))
        state.setTimeoutTimestamp((int(times.max()) + (within_us or 0)) // 1000 + 1)
        if any(keep):
            yield rows.loc[keep, list(columns)]
    return fn


def first_copies(stream: DataFrame, group: Sequence[str], same: Sequence[str], time: str, columns: Sequence[str],
                 order: Sequence[str] = (), within_us: int | None = None) -> DataFrame:
    """``columns`` of the rows that repeat no earlier row of their ``group``.

    Rows repeat each other when they agree in all of ``same``; with
    ``within_us`` only if the earlier one's ``time`` is at most so many
    microseconds before. ``order`` is the order of arrival. ``time`` needs a
    watermark: a group is forgotten once that has passed its last row (and
    ``within_us``).
    """
    ship_code()
    schema = T.StructType([stream.schema[c] for c in columns])
    digest = F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(same)]))))
    rows = stream.withColumn("_digest", digest).withColumn("_time_us", F.unix_micros(time))
    rows = rows.select(*dict.fromkeys([*group, *columns, *order, "_digest", "_time_us", time]))
    return rows.groupBy(*group).applyInPandasWithState(first_copy_function(columns, order, within_us), schema, SEEN_STATE,
                                                       "append", "EventTimeTimeout")
