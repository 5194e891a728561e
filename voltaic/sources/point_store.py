"""A store of measurement points that the same delivery can reach many times.

Points lie below the bucket they belong to and their UTC date, each with its
line-protocol text. A delivery adds only points that the store lacks or holds
with another value, so repeating one, or finishing one that broke off, adds no
duplicates. Nothing stored is replaced; of several values of a point, reading
takes the one delivered last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import utc_date
from voltaic.sources.sinks import points_as_lines, to_points

PLACED = ("_bucket", "_date")


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        return None


def _latest(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last delivered row of each point."""
    rest = [c for c in stored.columns if c not in (*keys, *PLACED)]
    last = F.max_by(F.struct(*rest), "_delivery").alias("_last")
    return stored.groupBy(*keys).agg(last).select(*keys, *[F.col("_last")[c].alias(c) for c in rest])


def read_points(spark: SparkSession, store: str, keys: Sequence[str]) -> DataFrame:
    """All points of the store, one row for each of ``keys``, with their ``line``."""
    return _latest(spark.read.parquet(store), keys).drop("_delivery")


def add_points(rows: DataFrame, store: str, measurement: str, bucket: str, keys: Sequence[str], tags: Sequence[str]) -> None:
    """Deliver ``rows`` (with ``field``, ``value`` and ``ts_ns``) as points of ``measurement``.

    ``bucket`` names the column of the bucket, ``keys`` those that identify a
    point (``ts_ns`` among them) and ``tags`` those written as tags. Only the
    dates of the rows are looked up in the store.
    """
    spark = rows.sparkSession
    as_line = points_as_lines(to_points(rows, measurement, list(tags), "field", "value"), keep=rows.columns)
    new = as_line.withColumn("_bucket", F.col(bucket)).withColumn("_date", utc_date("ts_ns"))
    stored, delivery = _stored(spark, store), 0
    if stored is not None:
        delivery = stored.agg(F.max("_delivery")).first()[0] + 1
        dates = F.broadcast(new.select("_date").distinct())  # one row a day
        held = _latest(stored.join(dates, "_date", "left_semi"), keys).select(*[F.col(c).alias(f"_held_{c}") for c in (*keys, "line")])
        new = new.join(held, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in (*keys, "line")]), "left_anti")
    new = new.withColumn("_delivery", F.lit(delivery).cast("long"))
    new.repartition(*PLACED, F.pmod(F.xxhash64("line"), F.lit(8))).write.mode("append").partitionBy(*PLACED).parquet(store)
