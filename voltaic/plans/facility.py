"""Jobs over facility item polls and grid histories (measurement ``facility``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_S, ts_to_ns
from voltaic.operators.dedupe import pick
from voltaic.operators.enrich import join_dimension
from voltaic.operators.series import link_series
from voltaic.operators.vocabulary import FACILITY_ITEMS, FACILITY_POWER_ITEMS, GRID_FIELDS, map_names
from voltaic.sources.facility_polls import POLL_SCHEMA, parse_polls
from voltaic.sources.grid_history import parse_grid
from voltaic.sources.parsed import Parsed
from voltaic.sources.tables import read_table

SECONDS_PER_DAY = 86_400


def load_facility_items_parsed(spark: SparkSession, root: str) -> Parsed:
    return parse_polls(read_table(spark, root, "facility_polls"))


def load_facility_items(spark: SparkSession, root: str) -> DataFrame:
    """Polled facility items as key, numeric value and clock."""
    return load_facility_items_parsed(spark, root).rows


def _with_item(items: DataFrame, sites: DataFrame, suffixes) -> DataFrame:
    """Items whose key is ``<site prefix>_<suffix>``, with column ``item`` = suffix."""
    dim = sites.select(F.col("site_id").alias("_site"), "item_prefix", "facility_id", "country_code")
    joined = join_dimension(items, dim, F.col("site_id") == F.col("_site"), "inner").drop("_site")
    prefix = F.concat(F.col("item_prefix"), F.lit("_"))
    item = F.when(F.col("key").startswith(prefix), F.expr("substring(key, length(item_prefix) + 2)"))
    return joined.withColumn("item", item).filter(F.col("item").isin(list(suffixes)))


def clock_ns():
    """An item's clock in epoch ns; NULL for clocks beyond the year 2262, such as those in ms."""
    return F.try_multiply(F.col("clock"), F.lit(NS_PER_S))


def facility_power_parsed(spark: SparkSession, root: str) -> Parsed:
    """Nine facility fields from polled items, skipping readings whose clock
    equals the last emitted clock of that site and field.

    The last emitted clock always equals the previous reading's clock (a
    dropped reading has exactly that clock), so the rule is a ``lag`` in
    poll order per site and field.
    """
    parsed = load_facility_items_parsed(spark, root)
    items = _with_item(parsed.rows, read_table(spark, root, "sites"), FACILITY_ITEMS)
    items = items.withColumn("field", map_names(F.col("item"), FACILITY_ITEMS)) \
                 .withColumn("poll_ns", ts_to_ns("polled_at")).withColumn("ts_ns", clock_ns())
    beyond = items.filter(F.col("ts_ns").isNull()).select(
        "poll_id", "key", F.lit("clock is out of range").alias("reason"), F.col("clock").cast("string").alias("raw"))
    linked = link_series(items.filter(F.col("ts_ns").isNotNull()), ["site_id", "field"], ts="poll_ns", carry=["clock"],
                         prefer=[F.col("poll_id").asc()], dedupe=False)
    emitted = linked.filter(F.col("prev_clock").isNull() | (F.col("prev_clock") != F.col("clock")))
    rows = emitted.select("poll_id", "site_id", "facility_id", "country_code", "field",
                          "ts_ns", "value")
    return Parsed(rows, parsed.rejects.unionByName(beyond))


def facility_power(spark: SparkSession, root: str) -> DataFrame:
    """Facility power and PUE readings, unchanged clocks skipped."""
    return facility_power_parsed(spark, root).rows


def missing_facility_items(spark: SparkSession, root: str) -> DataFrame:
    """Which of the nine expected items each poll lacks (computed per row)."""
    polls = read_table(spark, root, "facility_polls")
    sites = read_table(spark, root, "sites").select(F.col("site_id").alias("_site"), "item_prefix")
    result = F.from_json("response", POLL_SCHEMA)["result"]
    p = polls.select("poll_id", "site_id", "polled_at", result.alias("_result")).filter(F.col("_result").isNotNull())
    p = join_dimension(p, sites, F.col("site_id") == F.col("_site"), "inner")
    expected = F.array(*[F.concat(F.col("item_prefix"), F.lit("_" + s)) for s in FACILITY_ITEMS])
    present = F.transform(F.col("_result"), lambda x: x["key_"])
    return p.select("poll_id", "site_id", "polled_at",
                    F.explode(F.array_except(expected, F.coalesce(present, F.array()))).alias("missing_key"))


def facility_hourly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive power item readings differenced and divided by elapsed hours.

    One reading per site, item and clock (the latest poll wins), ordered by
    clock.
    """
    items = _with_item(load_facility_items(spark, root), read_table(spark, root, "sites"), FACILITY_POWER_ITEMS)
    linked = link_series(items, ["site_id", "item"], ts="clock", carry=["value"],
                         prefer=[F.col("polled_at").desc(), F.col("poll_id").desc()], bucket_ns=SECONDS_PER_DAY)
    linked = linked.filter(F.col("prev_clock").isNotNull())
    hours = (F.col("clock") - F.col("prev_clock")) / F.lit(3600.0)
    return linked.select("site_id", "item", "prev_clock", "clock",
                         ((F.col("value") - F.col("prev_value")) / hours).alias("value_per_hour"))


def load_grid_history_parsed(spark: SparkSession, root: str) -> Parsed:
    return parse_grid(read_table(spark, root, "grid_responses"))


def load_grid_history(spark: SparkSession, root: str) -> DataFrame:
    """Grid histories flattened to one row per entry."""
    return load_grid_history_parsed(spark, root).rows


def grid_values(spark: SparkSession, root: str) -> Parsed:
    """Latest non-null value per site, field and hour; null values rejected."""
    parsed = load_grid_history_parsed(spark, root)
    fields = {dt: f for dt, (_k, f) in GRID_FIELDS.items()}
    h = parsed.rows.withColumn("field", map_names(F.col("data_type"), fields)).filter(F.col("field").isNotNull())
    nulls = h.filter(F.col("value").isNull()).select("response_id", F.lit("null history value").alias("reason"),
                                                     F.col("ts_ns").cast("string").alias("raw"))
    latest = pick(h.filter(F.col("value").isNotNull()), ["site_id", "field", "ts_ns"],
                  F.struct("polled_at", "response_id"), ["value"], largest=True)
    return Parsed(latest, parsed.rejects.unionByName(nulls))


def grid_carbon(spark: SparkSession, root: str) -> DataFrame:
    """Hourly grid carbon intensity and renewable share per facility, latest poll winning."""
    latest = grid_values(spark, root).rows
    sites = read_table(spark, root, "sites").select(F.col("site_id").alias("_site"), "facility_id", "country_code")
    joined = join_dimension(latest, sites, F.col("site_id") == F.col("_site"), "left")
    return joined.select("site_id", "facility_id", "country_code", "field", "ts_ns", "value")
