"""Stored results that late rows revise, at a cost that follows the batch.

A table is kept in parts, such as the hours of its readings. A micro-batch
reads only the parts that its rows fall into, merges them, and writes new
versions of these parts with the results that follow from them. The list
``finished`` names the folder of each part's versions; it is added to last and
nothing is ever replaced, so a crash at any point leaves the table as it was,
and a batch that runs again starts from the same parts as before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "part long, batch long, folder string"
ROWS, RESULTS = "rows", "results"


def current_parts(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """``part`` and ``folder`` of each part's latest version (of batches below ``before``, if given)."""
    try:
        finished = spark.read.schema(FINISHED).parquet(f"{target}/finished")
    except AnalysisException:
        return None
    if before is not None:
        finished = finished.filter(F.col("batch") < before)
    return finished.groupBy("part").agg(F.max_by("folder", F.struct("batch", "folder")).alias("folder"))


def read_revised(spark: SparkSession, target: str, kind: str = RESULTS) -> DataFrame | None:
    """The latest results (or ``rows``) of all parts; None before the first batch."""
    parts = current_parts(spark, target)
    if parts is None:
        return None
    every = spark.read.parquet(f"{target}/{kind}")
    return every.join(F.broadcast(parts), (F.col("_part") == F.col("part")) & (F.col("_folder") == F.col("folder"))).drop("_part", "_folder", "part", "folder")


def revise(updates: DataFrame, batch_id: int, target: str, part: Column,
           merge: Callable[[DataFrame], DataFrame], result: Callable[[DataFrame], DataFrame]) -> None:
    """Add a micro-batch to the table below ``target``.

    ``part`` numbers the part of a row; ``merge`` turns old and new rows of
    whole parts into the rows to keep, and ``result`` turns those into the
    results, which must have the columns that ``part`` needs.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    touched = updates.select(part.alias("part")).distinct()
    parts = current_parts(spark, target, before=batch_id)
    old = [] if parts is None else parts.join(F.broadcast(touched), "part", "left_semi").collect()
    rows = updates
    if old:
        rows = spark.read.schema(updates.schema).parquet(*[f"{target}/{ROWS}/_folder={r['folder']}/_part={r['part']}" for r in old]).unionByName(updates)
    folder = f"{batch_id}-{uuid.uuid4().hex[:12]}"

    def write(table: DataFrame, kind: str) -> str:
        path = f"{target}/{kind}/_folder={folder}"
        table.withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(path)
        return path

    if not updates.isEmpty():
        merged = spark.read.schema(updates.schema).parquet(write(merge(rows), ROWS))
        write(result(merged), RESULTS)
        finished = touched.select("part", F.lit(batch_id).cast("long").alias("batch"), F.lit(folder).alias("folder"))
        finished.coalesce(1).write.mode("append").parquet(f"{target}/finished")
    updates.unpersist()
