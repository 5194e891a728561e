"""Long-term views of host agents' series: counters that survive reboots,
hourly roll-ups for retention, and how power follows load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_HOUR, floor_to, utc_hour
from voltaic.operators.dedupe import pick
from voltaic.operators.series import link_series, running_total
from voltaic.plans.host import PERCENT, POWER_SENSOR, agent_points, disk_samples, network_samples, parsed_points
from voltaic.session import fresh_path

COUNTER_KEYS = ["server_id", "measurement", "device", "field"]


def counter_totals(samples: DataFrame) -> DataFrame:
    """What each counter has counted since its first sample.

    A value below its predecessor is a restart from zero, so it counts whole.
    """
    linked = link_series(samples, COUNTER_KEYS, carry=["value"], prefer=[F.col("offset").asc()])
    step = (F.when(F.col("prev_value").isNull(), F.lit(0.0))
             .when(F.col("value") < F.col("prev_value"), F.col("value"))
             .otherwise(F.col("value") - F.col("prev_value")))
    steps = linked.select(*COUNTER_KEYS, "ts_ns", step.alias("step"))
    return running_total(steps, COUNTER_KEYS, "step", "total").select(*COUNTER_KEYS, "ts_ns", "total")


def counter_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Network and disk counters over a series' whole life, continuing through reboots."""
    return counter_totals(network_samples(spark, root).unionByName(disk_samples(spark, root)))


def power_curve(points: DataFrame) -> DataFrame:
    """Straight line of power over CPU load per server, by least squares.

    Power and load of one server and time meet in one aggregation, without a
    join. The fit keeps sums around running means, which partial results merge
    exactly, so large readings with small differences don't spoil it. A server
    with a single load has no line, and constant power no ``r2``.
    """
    is_power = (F.col("measurement") == "ipmi_sensor") & (F.col("tags")["name"] == POWER_SENSOR)
    is_load = (F.col("measurement") == "cpu") & (F.col("tags")["cpu"] == "cpu-total")
    reading = F.when(is_power, F.col("fields")["value"]).when(is_load, F.col("fields")["usage_active"])
    readings = points.select("server_id", "ts_ns", "offset", is_power.alias("is_power"), reading.alias("reading")).filter("reading is not null")
    first = lambda wanted: F.min(F.when(wanted, F.struct("offset", "reading")))["reading"]
    pairs = (readings.groupBy("server_id", "ts_ns").agg(first(F.col("is_power")).alias("watts"), (first(~F.col("is_power")) * F.lit(PERCENT)).alias("load"))
             .filter("watts is not null and load is not null"))
    varies = lambda column: F.min(column) < F.max(column)
    return pairs.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varies("load"), F.regr_intercept("watts", "load")).alias("idle_watts"),
        F.when(varies("load"), F.regr_slope("watts", "load")).alias("load_watts"),
        F.when(varies("load") & varies("watts"), F.regr_r2("watts", "load")).alias("r2"))


def server_power_curve(spark: SparkSession, root: str) -> DataFrame:
    """Idle power and power per unit of CPU load of each server, to find those that waste it."""
    return power_curve(agent_points(spark, root, ["ipmi_sensor", "cpu"]))


def series_text(tags: str = "tags"):
    """A tag set as ``key=value,...`` in byte order of the keys; separators inside are escaped."""
    escaped = lambda text: F.regexp_replace(text, r"([ ,=\\])", r"\\$1")
    return F.array_join(F.transform(F.array_sort(F.map_entries(tags)), lambda e: F.concat(escaped(e["key"]), F.lit("="), escaped(e["value"]))), ",")


def hourly_rollup(points: DataFrame) -> DataFrame:
    """Count, extremes, mean and last value of every numeric series and UTC hour.

    Rows are shuffled once, by series and hour; dropping second copies of a
    time and rolling up both work within that partitioning.
    """
    samples = points.select("measurement", series_text().alias("series"), "offset", "ts_ns", F.explode("fields").alias("field", "value"))
    keys = ["measurement", "series", "field", "_hour"]
    placed = samples.withColumn("_hour", floor_to("ts_ns", NS_PER_HOUR)).repartition(*keys)
    once = pick(placed, [*keys, "ts_ns"], F.col("offset"), ["value"])
    rolled = once.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.max_by("value", "ts_ns").alias("last_value"))
    return rolled.select("measurement", "series", "field", utc_hour("_hour").alias("hour"), "points", "min_value", "max_value", "mean_value", "last_value")


def downsample_hourly(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Hourly roll-up of all agent series, written to the new folder ``table`` by date and read back.

    Without ``table`` it goes to the work folder.
    """
    path = table or fresh_path(spark, "hourly-rollup")
    rolled = hourly_rollup(parsed_points(spark, root))
    rolled.withColumn("date", F.to_date("hour")).write.partitionBy("date").parquet(path)
    return spark.read.parquet(path).select(rolled.columns)
