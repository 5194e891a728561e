"""Range join of samples to the time spans that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_HOUR, floor_div


def join_spans(samples: DataFrame, spans: DataFrame, keys: Sequence[str], at: str, start: str, end: str,
               bucket_ns: int = NS_PER_HOUR) -> DataFrame:
    """Each sample with every span of its ``keys`` for which ``start <= at < end``.

    Spans are listed under each time bucket that they touch, so the join is
    one on equal keys and buckets, and a key with many rows is spread over
    its buckets. Choose buckets about as long as the spans, or longer. Apart
    from ``keys``, the two sides must not share column names.
    """
    touched = F.sequence(floor_div(start, bucket_ns), floor_div(F.col(end) - 1, bucket_ns))
    listed = spans.filter(F.col(start) < F.col(end)).withColumn("_slot", F.explode(touched))
    placed = samples.withColumn("_slot", floor_div(at, bucket_ns))
    return (placed.join(listed, [*keys, "_slot"])
                  .filter((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("_slot"))
