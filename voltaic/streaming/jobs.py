"""Streaming jobs: each maps a stream of a landed raw table to its result.

The stateful jobs key ``ordered_series`` by the job's series; output rows
carry ``kind`` = ``row`` (a result row) or ``dropped`` (late points that
arrived more than a day behind their series and were counted).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.timeconv import NS_PER_DAY, NS_PER_HOUR, NS_PER_S, floor_div, floor_to, ns_to_ts, utc_date
from voltaic.operators import user_function
from voltaic.operators.dedupe import pick
from voltaic.operators.enrich import attach_server_id, join_dimension
from voltaic.operators.user_function import METER_SCHEMA, METER_STATE, apply_with_state
from voltaic.operators.vocabulary import (CPU_EXPORT, DISK_BYTE_EXPORTS, DISK_OP_EXPORTS, FACILITY_ITEMS,
                                          GRID_FIELDS, NETWORK_EXPORTS, POWER_EXPORT, STREAM_KEYS, map_names)
from voltaic.plans.containers import merge_labels, pod_id_of
from voltaic.plans.facility import clock_ns
from voltaic.plans.host import (CPU_DRAM_FIELD, CPU_PACKAGE_FIELD, DISK_FIELDS, DISK_NAMES, NET_FIELDS,
                                POWER_SENSOR, exact_sum)
from voltaic.plans.remote import XGE_DEVICE, key_columns, missing_key_label
from voltaic.session import ship_code
from voltaic.sources.facility_polls import parse_polls
from voltaic.sources.grid_history import parse_grid
from voltaic.sources.line_protocol import parse_lines
from voltaic.sources.listings import pod_mentions
from voltaic.sources.scrapes import parse_scrapes
from voltaic.sources.series_export import parse_export_lines, series_entries
from voltaic.streaming.first_copies import first_copies
from voltaic.streaming.revisions import revise
from voltaic.streaming.series_state import ordered_series


def stream_points(agent_lines: DataFrame, measurements) -> DataFrame:
    """Parsed agent points with ``server_id`` (stream or batch)."""
    p = parse_lines(agent_lines, measurements=measurements).rows
    return p.withColumn("server_id", F.col("tags")["server_id"]).filter(F.col("server_id").isNotNull())


def _fields(points: DataFrame, fields) -> DataFrame:
    e = points.select("*", F.explode("fields").alias("field", "value"))
    return e.filter(F.col("field").isin(list(fields)))


def host_counters(agent_lines: DataFrame) -> DataFrame:
    """Network (eno*) and disk (sda, sdb) counter deltas as lines arrive."""
    p = stream_points(agent_lines, ["net", "diskio"])
    s = _fields(p, NET_FIELDS + DISK_FIELDS)
    device = F.when(F.col("measurement") == "net", F.col("tags")["interface"]).otherwise(F.col("tags")["name"])
    s = s.withColumn("device", device)
    keep = (((F.col("measurement") == "net") & F.col("device").startswith("eno") & (F.col("device") != "all")
             & F.col("field").isin(NET_FIELDS))
            | ((F.col("measurement") == "diskio") & F.col("device").isin(DISK_NAMES) & F.col("field").isin(DISK_FIELDS)))
    s = s.filter(keep)
    return ordered_series(s, ["server_id", "measurement", "device", "field"], "delta", ["offset"], "received_at")


def server_energy_joules(agent_lines: DataFrame) -> DataFrame:
    """Server energy in joules per interval (earlier reading) as lines arrive."""
    p = stream_points(agent_lines, ["ipmi_sensor"]).filter(F.col("tags")["name"] == POWER_SENSOR)
    s = _fields(p, ["value"])
    return ordered_series(s, ["server_id"], "joules", ["offset"], "received_at")


def energy_meter(agent_lines: DataFrame) -> DataFrame:
    """A running energy meter per server, in arrival order; also takes a stored table."""
    p = stream_points(agent_lines, ["ipmi_sensor"]).filter(F.col("tags")["name"] == POWER_SENSOR)
    s = _fields(p, ["value"]).select("server_id", "ts_ns", "value", "offset")
    return apply_with_state(s, ["server_id"], user_function.energy_meter, METER_SCHEMA, METER_STATE, ["offset"], max_gap_s=86_400)


def facility_readings(agent_lines: DataFrame) -> DataFrame:
    """Power-meter readings with their facility, ready for ``revise_facility_load``."""
    p = stream_points(agent_lines, ["ipmi_sensor"]).filter(F.col("tags")["name"] == POWER_SENSOR)
    readings = p.select(F.col("tags")["facility_id"].alias("facility_id"), "server_id", "ts_ns", "offset", F.col("fields")["value"].alias("watts"))
    return readings.filter("facility_id is not null and watts is not null")


def load_by_minute(readings: DataFrame) -> DataFrame:
    """Power per facility and minute: each server's mean reading, summed."""
    servers = readings.groupBy("facility_id", floor_to("ts_ns", 60 * NS_PER_S).alias("ts_ns"), "server_id").agg(
        (exact_sum("watts") / F.count(F.lit(1))).alias("mean_watts"))
    minutes = servers.groupBy("facility_id", "ts_ns").agg(F.count(F.lit(1)).alias("servers"), exact_sum("mean_watts").alias("watts"))
    return minutes.select("facility_id", "ts_ns", ns_to_ts("ts_ns").alias("minute"), "servers", "watts")


def revise_facility_load(readings: DataFrame, batch_id: int, target: str) -> None:
    """Add a batch of readings to the load table below ``target``, however late they are.

    Only the hours that the batch touches are read and written; of readings
    of one server and time the first to land counts. Read the table with
    ``revisions.read_revised``.
    """
    first = lambda rows: pick(rows, ["server_id", "ts_ns"], F.col("offset"), ["facility_id", "offset", "watts"]).select(rows.columns)
    revise(readings, batch_id, target, floor_div("ts_ns", NS_PER_HOUR), first, load_by_minute)


def gpu_energy_joules(agent_lines: DataFrame) -> DataFrame:
    """Summed GPU power times the gap to the next time, as lines arrive."""
    p = stream_points(agent_lines, ["nvidia_smi"])
    s = _fields(p, ["power_draw"]).withColumn("part", F.col("tags")["index"])
    return ordered_series(s, ["server_id"], "joules", ["offset"], "received_at", combine="sum")


def cpu_energy_joules(agent_lines: DataFrame) -> DataFrame:
    """Package plus DRAM power paired on exact times, times the gap to the next."""
    p = stream_points(agent_lines, ["powerstat_package"])
    s = _fields(p, [CPU_PACKAGE_FIELD, CPU_DRAM_FIELD]).withColumn("part", F.col("tags")["package"])
    s = s.withColumn("field", F.when(F.col("field") == CPU_PACKAGE_FIELD, F.lit("pkg")).otherwise(F.lit("dram")))
    return ordered_series(s, ["server_id"], "joules", ["offset"], "received_at", combine="packages")


def export_samples(export_lines: DataFrame, sites: DataFrame, measurements) -> DataFrame:
    """UTC samples of arriving export lines (stream-static join to the sites)."""
    return parse_export_lines(export_lines, sites, measurements).rows


def server_energy_kwh(export_lines: DataFrame, sites: DataFrame) -> DataFrame:
    """kWh per server interval from arriving power samples."""
    s = export_samples(export_lines, sites, [POWER_EXPORT]).withColumn("instance", F.col("tags")["instance"])
    return ordered_series(s, ["instance"], "kwh", ["line_id", "pos"], "polled_at")


def interval_totals(export_lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Guarded deltas of the eight network and disk counters as samples arrive."""
    s = export_samples(export_lines, sites, NETWORK_EXPORTS + DISK_BYTE_EXPORTS + DISK_OP_EXPORTS)
    s = s.withColumn("instance", F.col("tags")["instance"]).withColumn("device", F.col("tags")["device"])
    s = s.filter(~F.col("measurement").isin(NETWORK_EXPORTS) | F.col("device").rlike(XGE_DEVICE))
    return ordered_series(s, ["measurement", "instance", "device"], "guarded_delta", ["line_id", "pos"], "polled_at")


def remote_cpu_busy(export_lines: DataFrame, sites: DataFrame, servers: DataFrame) -> DataFrame:
    """Busy fraction from arriving idle-seconds counters, with server identity."""
    s = export_samples(export_lines, sites, [CPU_EXPORT]).filter(F.col("tags")["mode"] == "idle")
    s = s.withColumn("instance", F.col("tags")["instance"]).withColumn("cpu", F.col("tags")["cpu"])
    busy = ordered_series(s, ["instance", "cpu", "site_id"], "busy", ["line_id", "pos"], "polled_at")
    return attach_server_id(busy, servers)


def container_cpu_busy(scrapes: DataFrame, agents: DataFrame) -> DataFrame:
    """Container busy fractions with unchanged repeats suppressed, as scrapes arrive."""
    s = parse_scrapes(scrapes, agents, names=["container_cpu_usage_seconds_total"], keep=["scraped_at"]).rows
    s = s.withColumn("id", F.col("tags")["id"]).withColumn("cpu", F.col("tags")["cpu"])
    return ordered_series(s, ["server_id", "id", "cpu"], "suppressed_rate", ["scrape_id", "sample_no"], "scraped_at")


FACILITY_OUT = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("site_id", T.StringType()),
                             T.StructField("field", T.StringType()), T.StructField("ts_ns", T.LongType()),
                             T.StructField("value", T.DoubleType())])
CLOCK_STATE = T.StructType([T.StructField("clock", T.LongType())])


def facility_power(polls: DataFrame, sites: DataFrame) -> DataFrame:
    """Facility readings whose clock differs from the last emitted one, per site
    and field; the last clock is kept in the checkpointed state."""
    ship_code()
    items = parse_polls(polls).rows
    dim = sites.select(F.col("site_id").alias("_site"), "item_prefix")
    items = join_dimension(items, dim, F.col("site_id") == F.col("_site"), "inner").drop("_site")
    suffix = F.expr("substring(key, length(item_prefix) + 2)")
    items = items.filter(F.col("key").startswith(F.concat(F.col("item_prefix"), F.lit("_"))) &
                         suffix.isin(list(FACILITY_ITEMS))).withColumn("field", suffix)
    items = items.filter(clock_ns().isNotNull()).select("poll_id", "site_id", "polled_at", "field", "clock", "value")

    def fn(key, pdfs, state):
        last = state.get[0] if state.exists else None
        out = []
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["polled_at", "poll_id"], kind="stable")
        for r in rows.itertuples(index=False):
            if last is None or int(r.clock) != last:
                out.append((int(r.poll_id), key[0], key[1], int(r.clock) * 1_000_000_000, float(r.value)))
            last = int(r.clock)
        if last is not None:
            state.update((last,))
        if out:
            yield pd.DataFrame(out, columns=["poll_id", "site_id", "field", "ts_ns", "value"])

    return items.groupBy("site_id", "field").applyInPandasWithState(fn, FACILITY_OUT, CLOCK_STATE, "append",
                                                                     "NoTimeout")


REPLAY_WINDOW_US = 24 * 3_600 * 1_000_000
# An hour of one agent is kept in so many parts, in case its clock stands still.
LINE_PARTS = 4


def dedup_agent_lines(agent_lines: DataFrame, watermark_delay: str = "3650 days") -> DataFrame:
    """First copies of agent lines: a copy landing at most 24 hours after an
    earlier copy of the same agent and text is a replay. State is kept per
    agent and hour of the lines' own times, and expires ``watermark_delay`` and
    one day after its last line. Spark drops lines that land further behind the
    newest than that delay, so shorten it only where the landing times are known
    to be in order."""
    lines = agent_lines.filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    lines = lines.withWatermark("received_at", watermark_delay)
    # Copies have the same text, so any number taken from the text keeps them together.
    own_time = F.substring_index("line", " ", -1).try_cast("bigint")
    lines = lines.withColumn("_hour", F.coalesce(floor_div(own_time, NS_PER_HOUR), F.lit(0)))
    lines = lines.withColumn("_part", F.pmod(F.xxhash64("line"), F.lit(LINE_PARTS)))
    return first_copies(lines, ["agent", "_hour", "_part"], ["line"], "received_at", ["offset", "agent", "received_at", "line"],
                        ["offset"], REPLAY_WINDOW_US)


# Files of one measurement and date that a micro-batch writes at most.
FILES_PER_DATE = 4


def route_keyed_streams(export_lines: DataFrame, sites: DataFrame, dedupe_delay: str = "3650 days"):
    """Keyed histories and rejects of arriving export samples.

    Identical samples (measurement, labels, time, value) are written once;
    the samples seen of a series and day are kept until the event-time
    watermark is ``dedupe_delay`` past them. Spark drops samples that are
    further behind the newest one of any series than that, so a shorter delay
    saves state only where the stores are known to send no older samples.
    """
    s = parse_export_lines(export_lines, sites).rows
    known = F.col("measurement").isin(list(STREAM_KEYS))
    rejects = s.filter(~known | missing_key_label()).select(
        "line_id", "pos", F.when(~known, F.lit("unknown measurement")).otherwise(F.lit("missing key label")).alias("reason"),
        "measurement", F.to_json("tags").alias("labels"))
    good = (s.filter(known & ~missing_key_label())
             .select("measurement", *key_columns(), "value", "ts_ns", F.to_json(series_entries()).alias("_labels"),
                     floor_to("ts_ns", NS_PER_DAY).alias("_day"), ns_to_ts("ts_ns").alias("event_time"))
             .withWatermark("event_time", dedupe_delay))
    rows = first_copies(good, ["measurement", "_labels", "_day"], ["ts_ns", "value"], "event_time",
                        ["measurement", "instance", "cpu", "mode", "device", "value", "ts_ns"])
    rows = rows.withColumn("date", utc_date("ts_ns"))
    # A micro-batch writes a few files per measurement and date, not one from every task.
    rows = rows.repartition("measurement", "date", F.pmod(F.xxhash64("instance"), F.lit(FILES_PER_DATE)))
    return rows, rejects


def latest_updates(export_lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Keyed samples of arriving exports, ready for ``merge_latest``."""
    s = parse_export_lines(export_lines, sites, list(STREAM_KEYS)).rows
    return s.select("measurement", *key_columns(), "ts_ns", "value", "line_id", "pos")


LATEST_KEYS = ["measurement", "instance", "cpu", "mode", "device"]
LATEST_RANK = ["ts_ns", "line_id", "pos"]


def grid_updates(responses: DataFrame) -> DataFrame:
    """Non-null hourly grid values of arriving responses, ready for ``merge_latest``."""
    h = parse_grid(responses).rows
    fields = {dt: f for dt, (_k, f) in GRID_FIELDS.items()}
    h = h.withColumn("field", map_names(F.col("data_type"), fields))
    return h.filter(F.col("field").isNotNull() & F.col("value").isNotNull()).select(
        "site_id", "field", "ts_ns", "value", "polled_at", "response_id")


GRID_KEYS = ["site_id", "field", "ts_ns"]
GRID_RANK = ["polled_at", "response_id"]


def enrich_with_pods(scrapes: DataFrame, listings: DataFrame, agents: DataFrame):
    """Container CPU samples of a batch of scrapes labelled with their pod's
    labels as known at scrape time (latest listing at or before it).

    Works on static DataFrames; run it per micro-batch with the listings
    read afresh, so newly landed listings are seen. Returns (rows, rejects).
    """
    s = parse_scrapes(scrapes, agents, names=["container_cpu_usage_seconds_total"], keep=["scraped_at"]).rows
    s = s.withColumn("id", F.col("tags")["id"]).withColumn("pod_id", pod_id_of())
    # Samples carry all their columns through the window, so the pages are not parsed again for a join.
    sample = F.struct("scrape_id", "sample_no", "server_id", "value", "ts_ns", "tags")
    events = (s.filter(F.col("pod_id").isNotNull())
               .select("pod_id", F.col("scraped_at").alias("t"), F.lit(1).alias("kind"), sample.alias("sample"))
               .unionByName(pod_mentions(listings).select("pod_id", F.col("listed_at").alias("t"), F.lit(0).alias("kind"), "listing_id", "pos",
                                                          F.col("labels").alias("pod_labels")), allowMissingColumns=True))
    w = Window.partitionBy("pod_id").orderBy("t", "kind", "listing_id", "pos").rowsBetween(Window.unboundedPreceding, 0)
    asof = (events.withColumn("_labels", F.last("pod_labels", ignorenulls=True).over(w))
                  .filter(F.col("kind") == 1).select("pod_id", "sample.*", "_labels"))
    good = asof.filter(F.col("_labels").isNotNull()).select(
        "scrape_id", "sample_no", "server_id", "pod_id", "value", "ts_ns",
        merge_labels("tags", "_labels").alias("labels"))
    no_pod = F.when(F.col("id").isNull(), F.lit("no cgroup id")).otherwise(F.lit("cgroup of no pod"))
    rejects = (s.filter(F.col("pod_id").isNull()).select("scrape_id", "sample_no", no_pod.alias("reason"))
                .unionByName(asof.filter(F.col("_labels").isNull()).select(
                    "scrape_id", "sample_no", F.lit("pod not listed by scrape time").alias("reason"))))
    return good, rejects
