"""Grid-history reader: one row per hourly entry of a grid response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_S
from voltaic.operators.vocabulary import GRID_FIELDS
from voltaic.sources.parsed import Parsed

GRID_SCHEMA = ("struct<zone:string,history:array<struct<zone:string,datetime:string,"
               "carbonIntensity:double,renewablePercentage:double,isEstimated:boolean>>>")


def entry_time(text: Column) -> Column:
    """An ISO 8601 time, with or without seconds (which Spark's cast wants); NULL for other text."""
    return F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2})(?=Z|[+-]|$)", "$1:00").try_cast("timestamp")


def parse_grid(responses: DataFrame) -> Parsed:
    """``response_id, site_id, data_type, polled_at, zone, ts_ns, value, is_estimated``.

    The entry time is its ISO-8601 ``datetime`` cut to whole seconds. The
    value is the data type's own key (NULL stays NULL). Bodies without a
    history array and entries with an unreadable time are rejected.
    """
    j = F.from_json("body", GRID_SCHEMA)
    decoded = responses.withColumn("_h", j["history"])
    entries = decoded.select("response_id", "site_id", "data_type", "polled_at", F.explode("_h").alias("e"))
    ts = entry_time(F.col("e.datetime"))
    value = F.lit(None).cast("double")
    for data_type, (key, _field) in GRID_FIELDS.items():
        value = F.when(F.col("data_type") == data_type, F.col("e")[key]).otherwise(value)
    rows = entries.filter(ts.isNotNull()).select(
        "response_id", "site_id", "data_type", "polled_at", F.col("e.zone").alias("zone"),
        (F.unix_seconds(ts) * F.lit(NS_PER_S)).alias("ts_ns"), value.alias("value"),
        F.col("e.isEstimated").alias("is_estimated"))
    bad_entries = entries.filter(ts.isNull()).select(
        "response_id", F.lit("unreadable datetime").alias("reason"), F.col("e.datetime").alias("raw"))
    bad_bodies = decoded.filter(F.col("_h").isNull()).select(
        "response_id", F.lit("body without a history array").alias("reason"), F.col("body").alias("raw"))
    return Parsed(rows, bad_entries.unionByName(bad_bodies))
