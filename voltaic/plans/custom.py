"""Jobs that run user-supplied per-series logic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.dedupe import pick
from voltaic.operators.user_function import apply_per_series, counter_diff
from voltaic.plans.host import network_samples

RATE_SCHEMA = "server_id string, device string, field string, prev_ts_ns long, ts_ns long, value double"


def per_series_user_function(spark: SparkSession, root: str) -> DataFrame:
    """Network throughput per second on the physical interfaces, computed by
    the counter processor run as a user function over each ordered series."""
    s = network_samples(spark, root)
    s = pick(s, ["server_id", "device", "field", "ts_ns"], F.col("offset"), ["value"])
    return apply_per_series(s, ["server_id", "device", "field"], counter_diff, RATE_SCHEMA, ratio=True,
                            out_columns=["server_id", "device", "field", "prev_ts_ns", "ts_ns", "value"])
