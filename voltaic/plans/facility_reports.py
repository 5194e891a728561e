"""Daily sustainability reports of facilities: meter energy against the grid's hourly values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_S, floor_div, floor_to
from voltaic.operators.series import link_series
from voltaic.plans.facility import SECONDS_PER_DAY, _with_item, load_grid_history
from voltaic.plans.host import exact_sum
from voltaic.sources.facility_polls import parse_polls
from voltaic.sources.tables import read_table

GRID_METER, ONSITE_METER, IT_METER = "Total_Grid_Power", "Power_PV", "Total_IT_Power_Basic_Res"
WATT_SECONDS_PER_KWH = 3_600_000.0
#: Clocks from the year 10000 on, such as those in ms, name no date.
LAST_CLOCK = 253_402_300_799


def meter_hours(polls: DataFrame, sites: DataFrame, meters: list[str]) -> DataFrame:
    """Energy in kWh per site, meter (``item``) and UTC hour (epoch s).

    A reading holds until its meter's next clock and counts whole for the hour
    in which it starts; silences of a day or more count as nothing. Of readings
    with one clock the last polled wins.
    """
    items = _with_item(parse_polls(polls, every=True).rows, sites, meters).filter(F.col("clock") <= LAST_CLOCK)
    linked = link_series(items.select("site_id", "item", "clock", "value", "polled_at", "poll_id", "pos"), ["site_id", "item"], ts="clock", previous=False, following=True,
                         prefer=[F.col("polled_at").desc(), F.col("poll_id").desc(), F.col("pos").desc()], bucket_ns=SECONDS_PER_DAY)
    span = F.col("next_clock") - F.col("clock")
    spans = linked.filter(span < SECONDS_PER_DAY).withColumn("kwh", F.col("value") * span / F.lit(WATT_SECONDS_PER_KWH))
    return spans.groupBy("site_id", "item", floor_to("clock", 3600).alias("hour")).agg(exact_sum("kwh").alias("kwh"))


def grid_hours(history: DataFrame) -> DataFrame:
    """Grid values per site and UTC hour (epoch s): ``first_intensity``, as known when the date ended, and the latest ``intensity`` and ``renewable``."""
    known = history.filter("value is not null").withColumn("hour", floor_to(floor_div("ts_ns", NS_PER_S), 3600))
    rank, is_a = F.struct("polled_at", "response_id"), lambda data_type: F.col("data_type") == data_type
    in_time = F.col("polled_at") < F.timestamp_seconds(floor_to("hour", SECONDS_PER_DAY) + SECONDS_PER_DAY)
    latest = lambda which: F.max_by("value", F.when(which, rank))
    return known.groupBy("site_id", "hour").agg(latest(is_a("carbon-intensity") & in_time).alias("first_intensity"), latest(is_a("carbon-intensity")).alias("intensity"),
                                                latest(is_a("power-breakdown")).alias("renewable"))


def _metered(spark: SparkSession, root: str, meters: list[str]) -> DataFrame:
    """Meter energy by hour with the grid's values, and its UTC ``date``."""
    hours = meter_hours(read_table(spark, root, "facility_polls"), read_table(spark, root, "sites"), meters)
    days = floor_div("hour", SECONDS_PER_DAY).cast("int")
    return hours.join(grid_hours(load_grid_history(spark, root)), ["site_id", "hour"], "left").withColumn("date", F.date_add(F.lit("1970-01-01").cast("date"), days))


def _total(amount, name: str):
    """Sum of an amount, 0 if there is none."""
    return F.coalesce(exact_sum(amount), F.lit(0.0)).alias(name)


def facility_report_daily(spark: SparkSession, root: str) -> DataFrame:
    """Grid, on-site and IT energy of each site and date, with the emissions and renewable share of its grid energy.

    These cover the hours for which both grid values are known, ``covered_kwh``.
    """
    hours = _metered(spark, root, [GRID_METER, ONSITE_METER, IT_METER])
    of = lambda meter: exact_sum(F.when(F.col("item") == meter, F.col("kwh")))
    covered = F.when((F.col("item") == GRID_METER) & F.col("intensity").isNotNull() & F.col("renewable").isNotNull(), F.col("kwh"))
    return hours.groupBy("site_id", "date").agg(
        of(GRID_METER).alias("grid_kwh"), of(ONSITE_METER).alias("onsite_kwh"), of(IT_METER).alias("it_kwh"), _total(covered, "covered_kwh"),
        _total(covered * F.col("intensity"), "carbon_grams"), _total(covered * F.col("renewable") / F.lit(100.0), "renewable_kwh"))


def emission_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily grid emissions of each site as known when the date ended, and as later grid data restated them."""
    kwh = F.col("kwh")
    covered = lambda intensity: F.when(F.col(intensity).isNotNull(), kwh)
    return _metered(spark, root, [GRID_METER]).groupBy("site_id", "date").agg(
        exact_sum("kwh").alias("grid_kwh"),
        _total(covered("first_intensity"), "first_covered_kwh"), _total(kwh * F.col("first_intensity"), "first_grams"),
        _total(covered("intensity"), "final_covered_kwh"), _total(kwh * F.col("intensity"), "final_grams"))
