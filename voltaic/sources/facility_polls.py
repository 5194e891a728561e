"""Facility-poll reader: item responses to ``(key, clock, value)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.sources.parsed import Parsed

POLL_SCHEMA = "struct<result:array<struct<key_:string,lastclock:string,lastvalue:string>>>"
DECIMAL = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$"
INTEGER = r"^[-+]?[0-9]+$"


def numbered(items):
    """Items of one response with their position."""
    return F.transform(items, lambda x, i: F.struct(x["key_"].alias("key_"), x["lastclock"].alias("lastclock"),
                                                    x["lastvalue"].alias("lastvalue"), i.alias("pos")))


def last_per_key(items):
    """Items of one response without earlier duplicates of a key (the later wins).

    Works inside the row, so no shuffle is needed.
    """
    indexed = numbered(items)
    return F.filter(indexed, lambda x: ~F.exists(indexed, lambda y: y["key_"].eqNullSafe(x["key_"]) & (y["pos"] > x["pos"])))


def parse_polls(polls: DataFrame, every: bool = False) -> Parsed:
    """``poll_id, site_id, polled_at, key, clock, value`` per usable item.

    With ``every``, items that a later one of their key follows in the same
    response stay too, and ``pos`` tells their order.
    Items without a key, with a non-numeric value or non-integer clock, and responses that
    are not JSON or lack ``result``, go to the rejects.
    """
    j = F.from_json("response", POLL_SCHEMA)
    decoded = polls.withColumn("_result", j["result"])
    items = decoded.select("poll_id", "site_id", "polled_at", F.explode((numbered if every else last_per_key)(F.col("_result"))).alias("it"))
    key_ok = F.col("it.key_").isNotNull()
    value_ok = F.coalesce(F.col("it.lastvalue").rlike(DECIMAL), F.lit(False))
    clock = F.when(F.col("it.lastclock").rlike(INTEGER), F.col("it.lastclock").try_cast("bigint"))
    clock_ok = clock.isNotNull()
    rows = items.filter(key_ok & value_ok & clock_ok).select(
        "poll_id", "site_id", "polled_at", F.col("it.key_").alias("key"),
        clock.alias("clock"), F.col("it.lastvalue").try_cast("double").alias("value"),
        *([F.col("it.pos").alias("pos")] if every else []))
    bad_items = items.filter(~(key_ok & value_ok & clock_ok)).select(
        "poll_id", F.col("it.key_").alias("key"),
        F.when(~key_ok, F.lit("item without key")).when(~value_ok, F.lit("value is not a decimal number")).otherwise(F.lit("clock is not a 64-bit integer")).alias("reason"),
        F.col("it.lastvalue").alias("raw"))
    bad_polls = decoded.filter(F.col("_result").isNull()).select(
        "poll_id", F.lit(None).cast("string").alias("key"), F.lit("response without a result array").alias("reason"),
        F.col("response").alias("raw"))
    return Parsed(rows, bad_items.unionByName(bad_polls))
