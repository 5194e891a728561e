"""Intermediate tables on shared storage, and joins with lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import fresh_path

#: Keys (16 bytes each at most) that are sent to every executor; longer lists are joined by shuffling.
BROADCAST_KEYS = 2_000_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back: later steps survive lost executors.

    Parquet takes a third of what a checkpoint does. The folder stays, as
    results are lazy; the cluster's clean-up of that folder removes it.
    """
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def matching(table: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is (``left_anti``: is not) in a one-column table of keys, without moving the rows if the keys are few."""
    return table.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, keys.columns, how)
