"""Interval energy and traffic of servers, delivered as points of measurement ``server``.

Both jobs write to a point store and return what it then holds, so a repeated
run on the same store changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_S
from voltaic.operators.enrich import attach_server_id, stamp_site_tags
from voltaic.operators.series import link_series
from voltaic.operators.vocabulary import DISK_BYTE_EXPORTS, DISK_OP_EXPORTS, NETWORK_EXPORTS, POWER_EXPORT, REMOTE_FIELDS, map_names
from voltaic.plans.host import CPU_DRAM_FIELD, CPU_PACKAGE_FIELD, POWER_SENSOR, agent_points, exact_sum
from voltaic.plans.remote import XGE_DEVICE, by_series, export_samples, guarded_intervals, load_server_map
from voltaic.session import fresh_path
from voltaic.sources.point_store import add_points, read_points
from voltaic.sources.tables import read_table

PLACE = ["country_code", "facility_id", "rack_id"]
SERVER_JOULES, CPU_JOULES, GPU_JOULES = (f"{part}_energy_consumption_joules" for part in ("server", "cpu", "gpu"))
SERVER_KWH = "server_energy_consumption_kwh"


def power_parts(points: DataFrame) -> DataFrame:
    """Each power reading of the agents' points: ``field`` it counts towards, ``device``, ``part`` of the device (0 or 1) and ``watts``."""
    tag, number, is_a = lambda t: F.col("tags")[t], lambda f: F.col("fields")[f], lambda m: F.col("measurement") == m
    part = lambda field, device, part, watts: F.struct(F.lit(field).alias("field"), device.alias("device"), F.lit(part).alias("part"), watts.alias("watts"))
    parts = (F.when(is_a("ipmi_sensor") & (tag("name") == POWER_SENSOR), F.array(part(SERVER_JOULES, F.lit(None).cast("string"), 0, number("value"))))
              .when(is_a("powerstat_package"), F.array(part(CPU_JOULES, tag("package"), 0, number(CPU_PACKAGE_FIELD)), part(CPU_JOULES, tag("package"), 1, number(CPU_DRAM_FIELD))))
              .when(is_a("nvidia_smi"), F.array(part(GPU_JOULES, tag("index"), 0, number("power_draw")))))
    place = F.struct(*[tag(t).alias(t) for t in PLACE]).alias("place")
    return points.select("server_id", "ts_ns", "offset", place, F.inline(parts)).filter("watts is not null")


def server_watts(parts: DataFrame) -> DataFrame:
    """Watts per server, field and time, with the place that the earliest line behind them names.

    Devices add up; a CPU package counts only with both of its parts. Of
    readings that landed twice the first counts.
    """
    first = lambda part: F.min(F.when(F.col("part") == part, F.struct("offset", "place", "watts")))
    devices = parts.groupBy("server_id", "field", "ts_ns", "device").agg(first(0).alias("a"), first(1).alias("b"))
    devices = devices.filter(F.col("a").isNotNull() & (F.col("b").isNotNull() | (F.col("field") != CPU_JOULES)))
    devices = devices.withColumn("watts", F.col("a")["watts"] + F.coalesce(F.col("b")["watts"], F.lit(0.0)))
    origin = F.min(F.least(*[F.when(F.col(c).isNotNull(), F.struct(F.col(c)["offset"].alias("offset"), F.col(c)["place"].alias("place"))) for c in "ab"]))
    totals = devices.groupBy("server_id", "field", "ts_ns").agg(exact_sum("watts").alias("watts"), origin.alias("origin"))
    return totals.select("server_id", "field", "ts_ns", "watts", *[F.col("origin")["place"][t].alias(t) for t in PLACE])


def host_energy(spark: SparkSession, root: str) -> DataFrame:
    """Joules of each server, its CPUs and its GPUs between consecutive readings, by the earlier one."""
    watts = server_watts(power_parts(agent_points(spark, root, ["ipmi_sensor", "powerstat_package", "nvidia_smi"])))
    linked = link_series(watts, ["server_id", "field"], previous=False, following=True, dedupe=False).filter("next_ts_ns is not null")
    joules = F.col("watts") * (F.col("next_ts_ns") - F.col("ts_ns")) / F.lit(float(NS_PER_S))
    return linked.select(*PLACE, "server_id", "field", "ts_ns", joules.alias("value"))


def host_energy_points(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Deliver the agents' server, CPU and GPU energy to the bucket of each point's facility.

    ``store`` is the folder of the point store (default: a new one in the work folder).
    """
    store, keys = store or fresh_path(spark, "energy-points"), ["server_id", "field", "ts_ns"]
    rows = host_energy(spark, root)
    add_points(rows, store, "server", "facility_id", keys, [*PLACE, "server_id"])
    return read_points(spark, store, keys).select(rows.columns)


def remote_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Energy, network and disk totals of remote servers between consecutive samples, with site and server tags."""
    s = export_samples(spark, root, [POWER_EXPORT, *NETWORK_EXPORTS, *DISK_BYTE_EXPORTS, *DISK_OP_EXPORTS])
    power, network = F.col("measurement") == POWER_EXPORT, F.col("measurement").isin(NETWORK_EXPORTS)
    s = s.select("site_id", F.when(power, F.lit(SERVER_KWH)).otherwise(map_names(F.col("measurement"), REMOTE_FIELDS)).alias("field"), F.col("tags")["instance"].alias("instance"),
                 F.when(~power, F.col("tags")["device"]).alias("device"), "ts_ns", "value", "polled_at", "line_id", "pos", network.alias("_network"))
    s = s.filter(~F.col("_network") | F.coalesce(F.col("device").rlike(XGE_DEVICE), F.lit(False))).drop("_network")
    series = ["site_id", "field", "instance", "device"]
    intervals = guarded_intervals(by_series(spark, root, s, series), series)
    kwh = F.col("dt_s") / F.lit(3600.0) * F.col("value") / F.lit(1000.0)
    intervals = intervals.withColumn("value", F.when(F.col("field") == SERVER_KWH, kwh).otherwise(F.col("value") - F.col("prev_value")))
    tagged = stamp_site_tags(attach_server_id(intervals, load_server_map(spark, root)), read_table(spark, root, "sites"))
    return tagged.select("site_id", *PLACE, "server_id", "instance", "device", "field", "prev_ts_ns", "ts_ns", "value")


def remote_interval_points(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Deliver the interval totals of remote servers to the bucket of each site's facility.

    ``store`` is the folder of the point store (default: a new one in the work folder).
    """
    store, keys = store or fresh_path(spark, "interval-points"), ["site_id", "field", "instance", "device", "ts_ns"]
    rows = remote_intervals(spark, root)
    add_points(rows, store, "server", "facility_id", keys, ["site_id", *PLACE, "server_id", "instance", "device"])
    return read_points(spark, store, keys).select(rows.columns)
