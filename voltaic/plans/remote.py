"""Jobs over remote metrics-store exports (the remote deployment).

Each job decodes the export lines it needs, converts sample times to UTC,
keeps one sample per series and time (the latest poll wins) and computes
intervals with ``link_series``, which partitions by series and day so
that no single series ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import (floor_to, ns_to_ts, offset_rule_utc_ns,
                                        seconds_between, utc_date, wall_ms_to_utc_ns,
                                        whole_seconds_between)
from voltaic.operators.enrich import attach_server_id, join_dimension
from voltaic.operators.series import first_per_time, link_series, prepared, running_max_before
from voltaic.operators.vocabulary import (CPU_EXPORT, DISK_BYTE_EXPORTS, DISK_OP_EXPORTS, FAN_EXPORT,
                                          NETWORK_EXPORTS, POWER_EXPORT, REMOTE_FIELDS, STREAM_KEYS,
                                          map_names)
from voltaic.sources.parsed import Parsed
from voltaic.sources.series_export import EXPORT_SCHEMA, parse_export_lines, series_entries
from voltaic.sources.server_maps import parse_server_maps
from voltaic.sources.spread import EXPORTS_PER_TASK, spread, tasks_for
from voltaic.sources.tables import read_table



def latest_poll():
    """Preference among samples of one series at one time: the latest poll wins."""
    return [F.col("polled_at").desc(), F.col("line_id").desc(), F.col("pos").asc()]


MAX_GAP_S = 86_400
XGE_DEVICE = r"^xge[0-9]$"
# Export lines whose samples one task sorts at once.
EXPORTS_PER_SORT = 8_000


def export_samples(spark: SparkSession, root: str, measurements=None, first_only: bool = False) -> DataFrame:
    """UTC-timed samples of the export lines (malformed lines left out)."""
    lines = spread(read_table(spark, root, "export_lines"), EXPORTS_PER_TASK)
    sites = read_table(spark, root, "sites")
    return parse_export_lines(lines, sites, measurements, first_only).rows


def load_series_export(spark: SparkSession, root: str) -> DataFrame:
    """All samples of all export lines: one row per array position."""
    return load_series_export_parsed(spark, root).rows.select(
        "line_id", "pos", "site_id", "polled_at", "measurement", "tags", "value", "ts_ns")


def load_series_export_parsed(spark: SparkSession, root: str) -> Parsed:
    lines = read_table(spark, root, "export_lines")
    sites = read_table(spark, root, "sites")
    return parse_export_lines(lines, sites)


def load_server_map(spark: SparkSession, root: str) -> DataFrame:
    """Instance to server id from each remote site's current map."""
    return parse_server_maps(read_table(spark, root, "server_maps")).rows


def _label(name: str):
    return F.col("tags")[name]


def by_series(spark: SparkSession, root: str, samples: DataFrame, keys) -> DataFrame:
    """Samples dealt out by series and day, in shares that stay small however many exports there are.

    Tags are kept once, as the comparable column ``labels``.
    """
    if "tags" in samples.columns:
        samples = samples.withColumn("labels", series_entries()).drop("tags", "raw_ms")
    return prepared(samples, keys, tasks=tasks_for(read_table(spark, root, "export_lines"), EXPORTS_PER_SORT))


def guarded_intervals(samples: DataFrame, keys, dedupe_by=()) -> DataFrame:
    """Pair each sample with its predecessor and keep the guarded pairs.

    The pair counts when the two times, each floored to whole seconds,
    differ and are less than one day apart; every sample still serves as
    the next one's predecessor.
    """
    linked = link_series(samples, keys, carry=["value"], prefer=latest_poll(), dedupe_by=dedupe_by)
    dt = whole_seconds_between("ts_ns", "prev_ts_ns")
    return (linked.filter(F.col("prev_ts_ns").isNotNull())
                  .withColumn("dt_s", dt)
                  .filter((F.col("dt_s") != 0) & (F.col("dt_s") < MAX_GAP_S)))


def server_energy_kwh(spark: SparkSession, root: str) -> DataFrame:
    """Energy per server interval in kWh from exported power readings.

    Uses the later reading's watts over the whole-second interval since the
    previous reading; intervals of zero or of a day or more are dropped.
    """
    s = export_samples(spark, root, [POWER_EXPORT]).withColumn("instance", _label("instance"))
    iv = guarded_intervals(by_series(spark, root, s, ["instance"]), ["instance"])
    return iv.select(
        "instance", "ts_ns", "prev_ts_ns", F.col("value").alias("watts"),
        (((F.col("dt_s") / F.lit(3600.0)) * F.col("value")) / F.lit(1000.0)).alias("server_energy_consumption_kwh"),
    )


def _counter_totals(spark: SparkSession, root: str, measurements, device_pattern=None) -> DataFrame:
    s = (export_samples(spark, root, measurements)
         .withColumn("instance", _label("instance")).withColumn("device", _label("device")))
    if device_pattern:
        s = s.filter(F.col("device").rlike(device_pattern))
    keys = ["measurement", "instance", "device"]
    iv = guarded_intervals(by_series(spark, root, s, keys), keys)
    return iv.select(
        map_names(F.col("measurement"), REMOTE_FIELDS).alias("field"), "instance", "device",
        "prev_ts_ns", "ts_ns", (F.col("value") - F.col("prev_value")).alias("value"),
    )


def network_interval_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval byte and packet deltas of the xge interfaces, guarded."""
    return _counter_totals(spark, root, NETWORK_EXPORTS, XGE_DEVICE)


def disk_bytes_interval_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval bytes read and written per disk, guarded."""
    return _counter_totals(spark, root, DISK_BYTE_EXPORTS)


def disk_ops_interval_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval completed reads and writes per disk, guarded."""
    return _counter_totals(spark, root, DISK_OP_EXPORTS)


def cpu_not_idle_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Share of each guarded interval a CPU spent in each non-idle mode."""
    s = (export_samples(spark, root, [CPU_EXPORT])
         .withColumn("instance", _label("instance")).withColumn("cpu", _label("cpu"))
         .withColumn("mode", _label("mode"))
         .filter(F.col("mode") != "idle"))
    keys = ["instance", "cpu", "mode"]
    iv = guarded_intervals(by_series(spark, root, s, keys), keys, dedupe_by=["labels"])
    return iv.select("instance", "cpu", "mode", "prev_ts_ns", "ts_ns",
                     ((F.col("value") - F.col("prev_value")) / F.col("dt_s")).alias("cpu_not_idle_fraction"))


def _servers(spark: SparkSession, root: str) -> DataFrame:
    return load_server_map(spark, root).select("site_id", "instance", "server_id")


def remote_power_and_fans(spark: SparkSession, root: str) -> DataFrame:
    """Power and fan gauges of remote servers, renamed, with server identity."""
    s = export_samples(spark, root, [POWER_EXPORT, FAN_EXPORT])
    s = first_per_time(s, ["measurement", series_entries()], prefer=latest_poll())
    s = s.withColumn("instance", _label("instance"))
    s = attach_server_id(s, _servers(spark, root))
    return s.select("site_id", "instance", F.coalesce(_label("name"), F.lit("")).alias("sensor"), "server_id",
                    map_names(F.col("measurement"), REMOTE_FIELDS).alias("field"), "ts_ns", "value")


def cpu_busy_by_site(spark: SparkSession, root: str, first_only: bool = False) -> DataFrame:
    """Busy fraction per remote CPU, with the site that exported it."""
    s = (export_samples(spark, root, [CPU_EXPORT], first_only=first_only)
         .filter(_label("mode") == "idle")
         .withColumn("instance", _label("instance")).withColumn("cpu", _label("cpu")))
    keys = ["instance", "cpu"]
    linked = link_series(by_series(spark, root, s, keys), keys, carry=["value"], prefer=latest_poll(), dedupe_by=["labels"])
    linked = linked.filter(F.col("prev_ts_ns").isNotNull())
    busy = F.lit(1.0) - F.try_divide(F.col("value") - F.col("prev_value"), seconds_between("ts_ns", "prev_ts_ns"))
    out = attach_server_id(linked, _servers(spark, root))
    return out.select("site_id", "instance", "cpu", "server_id", "prev_ts_ns", "ts_ns", busy.alias("cpu_busy_fraction"))


def remote_cpu_busy(spark: SparkSession, root: str) -> DataFrame:
    """Busy fraction per remote CPU: one minus idle seconds per elapsed second."""
    return cpu_busy_by_site(spark, root).drop("site_id")


def remote_cpu_busy_compat(spark: SparkSession, root: str) -> DataFrame:
    """Busy fraction as the earlier crawler produced it: first sample per block only."""
    return cpu_busy_by_site(spark, root, first_only=True).drop("site_id")


def counter_deltas_by_site(spark: SparkSession, root: str, measurements, device_pattern=None) -> DataFrame:
    """Counter deltas per remote device, with the site that exported them."""
    s = (export_samples(spark, root, measurements)
         .withColumn("instance", _label("instance")).withColumn("device", _label("device")))
    if device_pattern:
        s = s.filter(F.col("device").rlike(device_pattern))
    keys = ["measurement", "instance", "device"]
    linked = link_series(by_series(spark, root, s, keys), keys, carry=["value"], prefer=latest_poll(), dedupe_by=["labels"])
    linked = linked.filter(F.col("prev_ts_ns").isNotNull())
    out = attach_server_id(linked, _servers(spark, root))
    return out.select("site_id", "instance", "device", "server_id",
                      map_names(F.col("measurement"), REMOTE_FIELDS).alias("field"),
                      "prev_ts_ns", "ts_ns", (F.col("value") - F.col("prev_value")).alias("value"))


def remote_network(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval network counter deltas of the xge interfaces, with server id."""
    return counter_deltas_by_site(spark, root, NETWORK_EXPORTS, XGE_DEVICE).drop("site_id")


def remote_disk(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval disk byte and operation deltas of all devices, with server id."""
    return counter_deltas_by_site(spark, root, DISK_BYTE_EXPORTS + DISK_OP_EXPORTS).drop("site_id")


def key_columns(measurement_col: str = "measurement"):
    """instance, cpu, mode, device promoted from the labels; NULL when not part of the key."""
    m = F.col(measurement_col)
    out = []
    for name in ["instance", "cpu", "mode", "device"]:
        members = [k for k, keys in STREAM_KEYS.items() if name in keys]
        out.append(F.when(m.isin(members), _label(name)).alias(name))
    return out


def missing_key_label(measurement_col: str = "measurement"):
    m = F.col(measurement_col)
    cond = F.lit(False)
    for meas, keys in STREAM_KEYS.items():
        lacks = F.lit(False)
        for k in keys:
            lacks = lacks | _label(k).isNull()
        cond = F.when(m == meas, lacks).otherwise(cond)
    return cond


def latest_sample_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Current value per primary key of the ten keyed telemetry streams."""
    s = export_samples(spark, root, list(STREAM_KEYS)).select("measurement", *key_columns(), "ts_ns", "value",
                                                              "polled_at", "line_id", "pos")
    keys = ["measurement", "instance", "cpu", "mode", "device"]
    rank = F.struct("ts_ns", "polled_at", "line_id", "pos")
    best = F.max_by(F.struct("ts_ns", "value"), rank)
    return s.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.ts_ns", "_b.value")


def route_keyed_streams_parsed(spark: SparkSession, root: str) -> Parsed:
    """Keyed histories plus the samples that cannot be routed."""
    s = export_samples(spark, root)
    known = F.col("measurement").isin(list(STREAM_KEYS))
    routable = s.filter(known & ~missing_key_label())
    rejects = s.filter(~known | missing_key_label()).select(
        "line_id", "pos",
        F.when(~known, F.lit("unknown measurement")).otherwise(F.lit("missing key label")).alias("reason"),
        "measurement", "tags")
    routed = (routable.withColumn("_entries", series_entries())
                      .dropDuplicates(["measurement", "_entries", "ts_ns", "value"]).drop("_entries"))
    rows = routed.select("measurement", *key_columns(), "tags", "value", "ts_ns",
                         ns_to_ts("ts_ns").alias("event_time"), utc_date("ts_ns").alias("date"))
    return Parsed(rows, rejects)


def route_keyed_streams(spark: SparkSession, root: str) -> DataFrame:
    """Exported samples split into ten keyed histories, key labels promoted."""
    return route_keyed_streams_parsed(spark, root).rows


def write_keyed_history(history: DataFrame, path: str, mode: str = "append") -> None:
    """Store keyed histories partitioned by measurement and UTC date."""
    history.write.mode(mode).partitionBy("measurement", "date").parquet(path)


def export_times_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Every exported timestamp with its true UTC time and the older offset rule."""
    lines = read_table(spark, root, "export_lines").filter(F.col("line").rlike(r"\S"))
    sites = read_table(spark, root, "sites")
    j = F.from_json("line", EXPORT_SCHEMA)
    ts = lines.select("line_id", "site_id", F.posexplode(j["timestamps"]).alias("pos", "raw_ms"))
    zones = sites.select(F.col("site_id").alias("_zsite"), F.col("store_time_zone").alias("_zone"))
    ts = join_dimension(ts, zones, F.col("site_id") == F.col("_zsite"), "left")
    return ts.select("line_id", F.col("pos").cast("int").alias("pos"), "raw_ms",
                     wall_ms_to_utc_ns("raw_ms", "_zone").alias("ts_ns"),
                     offset_rule_utc_ns("raw_ms", "_zone").alias("compat_ts_ns"))


def series_name():
    """``measurement,label=value,...`` with labels sorted by name."""
    pairs = F.transform(F.array_sort(F.map_entries(F.col("tags"))),
                        lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.when(F.size(F.col("tags")) == 0, F.col("measurement")) \
        .otherwise(F.concat_ws(",", F.col("measurement"), F.array_join(pairs, ",")))


def newer_than_seen_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples newer than everything received earlier for their series.

    Arrival order is ``polled_at, line_id, pos``; replays and older samples
    from overlapping exports are dropped.
    """
    s = export_samples(spark, root)
    arrival = [F.col("polled_at"), F.col("line_id"), F.col("pos")]
    day = floor_to(F.unix_micros(F.col("polled_at")), 86_400 * 1_000_000)
    r = running_max_before(s, ["measurement", series_entries()], arrival, "ts_ns", day, out="_seen")
    kept = r.filter(F.col("_seen").isNull() | (F.col("ts_ns") > F.col("_seen")))
    return kept.select(series_name().alias("series"), "line_id", "pos", "ts_ns", "value")


def unknown_instances(spark: SparkSession, root: str) -> DataFrame:
    """Exported instances missing from their site's current server map."""
    s = export_samples(spark, root).withColumn("instance", _label("instance")).filter(F.col("instance").isNotNull())
    known = _servers(spark, root).select(F.col("site_id").alias("_ks"), F.col("instance").alias("_ki"))
    unknown = join_dimension(s, known, (F.col("site_id") == F.col("_ks")) & (F.col("instance") == F.col("_ki")),
                             "left_anti")
    distinct = unknown.select("site_id", "instance", "measurement", series_entries().alias("_e"), "ts_ns") \
        .dropDuplicates(["site_id", "measurement", "_e", "ts_ns"])
    return distinct.groupBy("site_id", "instance").agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts_ns").alias("first_ts_ns"), F.max("ts_ns").alias("last_ts_ns"))
