"""Keep one row per key: hash aggregation with map-side combine.

``pick_first`` groups by the key and keeps the row that sorts first by an
ordering struct. Being an aggregate, it combines partially before the
shuffle, so repeated copies of a hot key collapse on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str],
         largest: bool = False) -> DataFrame:
    """One row per ``keys``: ``columns`` of the row with the min (or max) ``order``."""
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    agg = F.max_by(payload, order) if largest else F.min_by(payload, order)
    return df.groupBy(*keys).agg(agg.alias("_p")).select(*keys, *[F.col("_p")[c].alias(c) for c in columns])
