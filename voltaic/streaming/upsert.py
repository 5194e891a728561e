"""Upserts of micro-batches into a latest-value table.

The table is kept as versioned snapshots ``<target>/v=<batch_id>`` plus a
list ``<target>/_pointer`` of the finished versions, of which the latest is
current. Each batch merges its rows into the snapshot before it (the row with
the largest rank per key wins), writes the result as a new version and adds
it to the list. Nothing in the list is ever replaced, so a crash at any point
leaves the last finished version current, and re-running a batch writes the
same version with the same content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_version(spark: SparkSession, target: str, before: int | None = None) -> int | None:
    """The latest finished version (below ``before``, if given)."""
    try:
        finished = spark.read.schema("version long").parquet(f"{target}/_pointer")
    except AnalysisException:
        return None
    if before is not None:
        finished = finished.filter(F.col("version") < before)
    return finished.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The table as of its latest merged batch (None before the first batch)."""
    version = current_version(spark, target, before)
    return None if version is None else spark.read.parquet(f"{target}/v={version}")


def merge_latest(updates: DataFrame, batch_id: int, target: str, keys: Sequence[str],
                 rank: Sequence[str], columns: Sequence[str]) -> None:
    """Merge ``updates`` into ``target``: per key the row with the largest ``rank`` wins.

    ``rank`` columns are kept in the table so later batches compare against
    them; ``columns`` are the payload.
    """
    spark = updates.sparkSession
    fields = list(dict.fromkeys([*columns, *rank]))
    rows = updates.select(*keys, *fields)
    current = read_current(spark, target, before=batch_id)
    if current is not None:
        rows = current.select(*keys, *fields).unionByName(rows)
    best = F.max_by(F.struct(*fields), F.struct(*rank))
    merged = rows.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col("_b")[c].alias(c) for c in fields])
    merged.write.mode("overwrite").parquet(f"{target}/v={batch_id}")
    spark.createDataFrame([(batch_id,)], "version long").coalesce(1).write.mode("append").parquet(f"{target}/_pointer")
