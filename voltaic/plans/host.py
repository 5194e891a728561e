"""Jobs over host agents' line protocol (the host deployment).

Agent lines are parsed once per job, restricted by a measurement prefix
that the parquet scan evaluates; lines without ``server_id`` are ignored.
Per series and time the line with the smallest landing offset wins, so
lines that land twice count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.dedupe import pick
from voltaic.operators.series import link_series, prepared
from voltaic.operators.vocabulary import HOST_FIELDS, map_names
from voltaic.sources.line_protocol import measurement_prefilter, parse_lines
from voltaic.sources.spread import spread
from voltaic.sources.tables import read_table

POWER_SENSOR = "instantaneous_power_reading"
CPU_PACKAGE_FIELD = "current_power_consumption_watts"
CPU_DRAM_FIELD = "current_dram_power_consumption_watts"
NET_FIELDS = ["bytes_sent", "bytes_recv", "packets_sent", "packets_recv"]
DISK_FIELDS = ["reads", "writes", "read_bytes", "write_bytes"]
DISK_NAMES = ["sda", "sdb"]
GPU_FIELDS = ["power_draw", "fan_speed", "utilization_gpu"]
# Scale from percent to a fraction.
PERCENT = 0.01
# The earlier processor multiplied watt-hours by the joules in a kWh, which
# gives 1,000 times the true joules; kept for comparison with stored history.
COMPAT_JOULES_PER_WATT_HOUR = 3_600_000
SECONDS_PER_HOUR = 3_600
# Sums of 10^11 values below this fit into DECIMAL(38,12).
DECIMAL_LIMIT = 1e15


def parsed_points(spark: SparkSession, root: str, measurements: Sequence[str] | None = None) -> DataFrame:
    """All agent points that parse, with or without ``server_id``."""
    lines = read_table(spark, root, "agent_lines")
    wanted = None if measurements is None else measurement_prefilter(F.col("line"), measurements)
    return parse_lines(spread(lines, where=wanted)).rows


def agent_points(spark: SparkSession, root: str, measurements: Sequence[str] | None = None,
                 points: DataFrame | None = None) -> DataFrame:
    """Parsed agent points that carry ``server_id`` (promoted to a column).

    ``points``, when given, is an already parsed result of this function
    (for example persisted once for several jobs) and is only filtered.
    """
    if points is not None:
        return points if measurements is None else points.filter(F.col("measurement").isin(list(measurements)))
    points = parsed_points(spark, root, measurements)
    return points.withColumn("server_id", F.col("tags")["server_id"]).filter(F.col("server_id").isNotNull())


def field_samples(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per point and wanted numeric field: ``field, value``."""
    exploded = points.select("*", F.explode(F.col("fields")).alias("field", "value"))
    return exploded.filter(F.col("field").isin(list(fields))).drop("fields", "text_fields")


def _tag(name: str):
    return F.col("tags")[name]


def _first_offset(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per ``keys`` (which include ``ts_ns``) the row of the smallest offset."""
    return pick(df, keys, F.col("offset"), columns)


# ---------------------------------------------------------------- gauges

def host_power_and_fans(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Server power and fan speeds from the baseboard sensors, renamed."""
    s = field_samples(agent_points(spark, root, ["ipmi_sensor"], points), ["value"]).withColumn("sensor", _tag("name"))
    s = s.filter((F.col("sensor") == POWER_SENSOR) | F.col("sensor").startswith("fan"))
    d = _first_offset(s, ["server_id", "sensor", "ts_ns"], ["value"])
    field = F.when(F.col("sensor") == POWER_SENSOR, F.lit(HOST_FIELDS[("ipmi_sensor", POWER_SENSOR)])) \
        .otherwise(F.lit(HOST_FIELDS[("ipmi_sensor", "fan")]))
    return d.select("server_id", "sensor", field.alias("field"), "ts_ns", "value")


def host_cpu_power(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """CPU package and DRAM power per socket, renamed; the TDP is dropped."""
    s = field_samples(agent_points(spark, root, ["powerstat_package"], points), [CPU_PACKAGE_FIELD, CPU_DRAM_FIELD])
    s = s.withColumn("cpu", _tag("package"))
    d = _first_offset(s, ["server_id", "cpu", "field", "ts_ns"], ["value"])
    names = {f: HOST_FIELDS[("powerstat_package", f)] for f in (CPU_PACKAGE_FIELD, CPU_DRAM_FIELD)}
    return d.select("server_id", "cpu", map_names(F.col("field"), names).alias("field"), "ts_ns", "value")


def host_gpu(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """GPU power, fan and busy fraction per GPU; utilisation scaled to a fraction."""
    s = field_samples(agent_points(spark, root, ["nvidia_smi"], points), GPU_FIELDS).withColumn("gpu", _tag("index"))
    d = _first_offset(s, ["server_id", "gpu", "field", "ts_ns"], ["value"])
    names = {f: HOST_FIELDS[("nvidia_smi", f)] for f in GPU_FIELDS}
    value = F.when(F.col("field") == "utilization_gpu", F.col("value") * F.lit(PERCENT)).otherwise(F.col("value"))
    return d.select("server_id", "gpu", map_names(F.col("field"), names).alias("field"), "ts_ns", value.alias("value"))


def host_cpu_busy(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Busy fraction per core from active-usage percent; the total row is excluded."""
    s = field_samples(agent_points(spark, root, ["cpu"], points), ["usage_active"]).withColumn("cpu", _tag("cpu"))
    s = s.filter(F.col("cpu").rlike("^cpu[0-9]+$"))
    d = _first_offset(s, ["server_id", "cpu", "ts_ns"], ["value"])
    return d.select("server_id", "cpu", "ts_ns", (F.col("value") * F.lit(PERCENT)).alias("cpu_busy_fraction"))


# ---------------------------------------------------------------- counters

def counter_deltas(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``value - previous value`` per series, at the later point's time.

    The first point of a series yields nothing; a restart yields a negative
    delta, which is kept. No gap limit.
    """
    linked = link_series(samples, keys, carry=["value"], prefer=[F.col("offset").asc()])
    return (linked.filter(F.col("prev_ts_ns").isNotNull())
                  .withColumn("delta", F.col("value") - F.col("prev_value")))


def network_samples(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    s = field_samples(agent_points(spark, root, ["net"], points), NET_FIELDS).withColumn("device", _tag("interface"))
    return s.filter(F.col("device").startswith("eno") & (F.col("device") != "all"))


def disk_samples(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    s = field_samples(agent_points(spark, root, ["diskio"], points), DISK_FIELDS).withColumn("device", _tag("name"))
    return s.filter(F.col("device").isin(DISK_NAMES))


def host_network(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Per-interval counter deltas of the physical (eno*) interfaces, renamed."""
    d = counter_deltas(network_samples(spark, root, points=points), ["server_id", "device", "field"])
    names = {f: HOST_FIELDS[("net", f)] for f in NET_FIELDS}
    return d.select("server_id", "device", map_names(F.col("field"), names).alias("field"),
                    "prev_ts_ns", "ts_ns", F.col("delta").alias("value"))


def host_disk(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Per-interval operation and byte deltas of disks sda and sdb, renamed."""
    d = counter_deltas(disk_samples(spark, root, points=points), ["server_id", "device", "field"])
    names = {f: HOST_FIELDS[("diskio", f)] for f in DISK_FIELDS}
    return d.select("server_id", "device", map_names(F.col("field"), names).alias("field"),
                    "prev_ts_ns", "ts_ns", F.col("delta").alias("value"))


# ---------------------------------------------------------------- energy

def _joules(watts, next_ts, ts, compat: bool):
    span_ns = F.col(next_ts) - F.col(ts)
    if compat:
        return F.col(watts) * ((span_ns / F.lit(1e9)) / F.lit(float(SECONDS_PER_HOUR))) \
            * F.lit(float(COMPAT_JOULES_PER_WATT_HOUR))
    return F.col(watts) * span_ns / F.lit(1e9)


def energy_from_totals(totals: DataFrame, out: str, compat: bool = False) -> DataFrame:
    """Earlier-reading energy: each total times the gap to the next total.

    ``totals``: ``server_id, ts_ns, watts`` with one row per server and time.
    The last total of a server yields nothing; there is no gap limit.
    """
    linked = link_series(totals, ["server_id"], previous=False, following=True, dedupe=False)
    linked = linked.filter(F.col("next_ts_ns").isNotNull())
    return linked.select("server_id", "ts_ns", "next_ts_ns", _joules("watts", "next_ts_ns", "ts_ns", compat).alias(out))


def power_readings(spark: SparkSession, root: str, columns: Sequence[str] = ("value",),
                   points: DataFrame | None = None) -> DataFrame:
    """One power-meter reading per server and time (smallest offset wins)."""
    s = field_samples(agent_points(spark, root, ["ipmi_sensor"], points), ["value"]).filter(_tag("name") == POWER_SENSOR)
    return _first_offset(s, ["server_id", "ts_ns"], list(columns))


def _server_energy(spark: SparkSession, root: str, compat: bool, points: DataFrame | None = None) -> DataFrame:
    totals = power_readings(spark, root, points=points).withColumnRenamed("value", "watts")
    return energy_from_totals(totals, "server_energy_consumption_joules", compat)


def server_energy_joules(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Server energy per interval in joules from the power meter (earlier reading)."""
    return _server_energy(spark, root, compat=False, points=points)


def server_energy_joules_compat(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """The same intervals with the earlier processor's factor (1,000 x joules)."""
    return _server_energy(spark, root, compat=True, points=points)


def exact_sum(col):
    """Sum of doubles through DECIMAL, so the result does not depend on row order.

    Values that no working device reports don't fit there and are added as doubles.
    """
    value = F.col(col) if isinstance(col, str) else col
    usual = F.abs(value) < F.lit(DECIMAL_LIMIT)
    added = F.sum(F.when(usual, value).cast("decimal(38,12)")).cast("double")
    absurd = F.sum(F.when(~usual, value))
    return F.when(absurd.isNull(), added).otherwise(F.coalesce(added, F.lit(0.0)) + absurd)


def gpu_totals(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Summed GPU power per server and time (GPUs reporting at exactly that time)."""
    s = field_samples(agent_points(spark, root, ["nvidia_smi"], points), ["power_draw"]).withColumn("gpu", _tag("index"))
    s = prepared(s, ["server_id"])
    d = _first_offset(s, ["_series", "_bucket", "server_id", "gpu", "ts_ns"], ["value"])
    return d.groupBy("_series", "_bucket", "server_id", "ts_ns").agg(exact_sum("value").alias("watts"))


def _gpu_energy(spark: SparkSession, root: str, compat: bool, points: DataFrame | None = None) -> DataFrame:
    return energy_from_totals(gpu_totals(spark, root, points=points), "gpu_energy_consumption_joules", compat)


def gpu_energy_joules(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Energy of all GPUs of a server per interval, in joules."""
    return _gpu_energy(spark, root, compat=False, points=points)


def gpu_energy_joules_compat(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """GPU energy intervals with the earlier processor's factor (1,000 x joules)."""
    return _gpu_energy(spark, root, compat=True, points=points)


def cpu_totals(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Package plus DRAM watts per server and time, over packages with both values."""
    s = field_samples(agent_points(spark, root, ["powerstat_package"], points), [CPU_PACKAGE_FIELD, CPU_DRAM_FIELD])
    s = prepared(s.withColumn("package", _tag("package")), ["server_id"])
    first = F.struct(F.col("offset"), F.col("value"))
    pkg = F.min(F.when(F.col("field") == CPU_PACKAGE_FIELD, first))["value"]
    dram = F.min(F.when(F.col("field") == CPU_DRAM_FIELD, first))["value"]
    per_package = (s.groupBy("_series", "_bucket", "server_id", "package", "ts_ns")
                    .agg(pkg.alias("pkg"), dram.alias("dram"))
                    .filter(F.col("pkg").isNotNull() & F.col("dram").isNotNull())
                    .withColumn("both", F.col("pkg") + F.col("dram")))
    return per_package.groupBy("_series", "_bucket", "server_id", "ts_ns").agg(exact_sum("both").alias("watts"))


def _cpu_energy(spark: SparkSession, root: str, compat: bool, points: DataFrame | None = None) -> DataFrame:
    return energy_from_totals(cpu_totals(spark, root, points=points), "cpu_energy_consumption_joules", compat)


def cpu_energy_joules(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """CPU package plus DRAM energy per server interval, in joules."""
    return _cpu_energy(spark, root, compat=False, points=points)


def cpu_energy_joules_compat(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """CPU energy intervals with the earlier processor's factor (1,000 x joules)."""
    return _cpu_energy(spark, root, compat=True, points=points)
