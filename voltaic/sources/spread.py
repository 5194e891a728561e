"""Shares of raw text that one task parses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of each kind of raw table that one task parses in a few seconds.
LINES_PER_TASK = 200_000
EXPORTS_PER_TASK = 25_000
PAGES_PER_TASK = 2_000
# Up to this many shuffle partitions, Spark writes rows as they come; above,
# a task that reads a large row group would hold its text to sort it.
MOST_TASKS = 200


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """Tasks that ``df`` needs at ``rows_per_task``, and at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def spread(df: DataFrame, rows_per_task: int = LINES_PER_TASK, where: Column | None = None) -> DataFrame:
    """Deal the rows of a stored table out to as many tasks as their number needs.

    A parquet row group is read by one task, however many splits its file
    has, so the rows that each task of the scan gets are counted (from the
    footers). A table whose row groups already keep all cores busy with small
    shares is left alone. ``where`` keeps rows before they are dealt out.
    """
    shares = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = df if where is None else df.filter(where)
    if len(shares) >= cores and max(shares) <= rows_per_task:
        return wanted
    tasks = max(cores, min(MOST_TASKS, -(-sum(shares) // rows_per_task)))
    return wanted.repartition(tasks, *df.columns)
