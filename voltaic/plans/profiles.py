"""Whole deployments: every job of a profile unified into ``server`` and
``facility`` samples of the common vocabulary, stamped with identity tags.

Output shape: ``measurement, tags, field, value, ts_ns``. Use
``to_lines``/``plan_batches`` from ``voltaic.sources.sinks`` to deliver it
per facility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.enrich import join_dimension, stamp_site_tags
from voltaic.operators.vocabulary import (DISK_BYTE_EXPORTS, DISK_OP_EXPORTS, FACILITY, IDENTITY_TAGS, NETWORK_EXPORTS,
                                          SERVER)
from voltaic.plans import containers, facility, host, remote
from voltaic.sources.sinks import format_line, plan_batches, write_batches
from voltaic.session import ensure_checkpoint_dir
from voltaic.sources.tables import read_table

SAMPLE_COLUMNS = ["measurement", "tags", "field", "value", "ts_ns"]


def as_samples(df: DataFrame, measurement: str, tag_cols: Sequence[str], field: str | None = None,
               value: str = "value") -> DataFrame:
    """Rows as samples: NULL tags left out, field from a column or a constant."""
    pairs = [F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in tag_cols]
    tags = F.map_from_entries(F.filter(F.array(*pairs), lambda p: p["v"].isNotNull()))
    field_col = F.col("field") if field is None else F.lit(field)
    return df.select(F.lit(measurement).alias("measurement"), tags.alias("tags"), field_col.alias("field"),
                     F.col(value).cast("double").alias("value"), "ts_ns")


def _with_agent_identity(df: DataFrame, agents: DataFrame) -> DataFrame:
    ident = agents.select(F.col("server_id").alias("_sid"), "country_code", "facility_id", "rack_id").dropDuplicates(["_sid"])
    return join_dimension(df, ident, F.col("server_id") == F.col("_sid"), "left").drop("_sid")


HOST_MEASUREMENTS = ["ipmi_sensor", "powerstat_package", "nvidia_smi", "cpu", "net", "diskio"]


def host_profile(spark: SparkSession, root: str) -> DataFrame:
    """The host deployment: agent gauges and counters, container busy
    fractions, facility power and grid carbon, as one stream of samples.

    Agent lines are parsed once; the parsed points are checkpointed to the
    shared work folder (which also cuts the lineage) and feed every job.
    """
    ensure_checkpoint_dir(spark)
    pts = host.agent_points(spark, root, HOST_MEASUREMENTS).checkpoint(eager=True)
    agents = read_table(spark, root, "agents")
    ident = list(IDENTITY_TAGS)
    parts = [
        as_samples(_with_agent_identity(host.host_power_and_fans(spark, root, pts), agents), SERVER,
                   ident + ["sensor"]),
        as_samples(_with_agent_identity(host.host_cpu_power(spark, root, pts), agents), SERVER, ident + ["cpu"]),
        as_samples(_with_agent_identity(host.host_gpu(spark, root, pts), agents), SERVER, ident + ["gpu"]),
        as_samples(_with_agent_identity(host.host_cpu_busy(spark, root, pts), agents), SERVER, ident + ["cpu"],
                   "cpu_busy_fraction", "cpu_busy_fraction"),
        as_samples(_with_agent_identity(host.host_network(spark, root, pts), agents), SERVER, ident + ["device"]),
        as_samples(_with_agent_identity(host.host_disk(spark, root, pts), agents), SERVER, ident + ["device"]),
        as_samples(_with_agent_identity(containers.container_cpu_busy(spark, root), agents), SERVER,
                   ident + ["id", "cpu"], "cpu_busy_fraction", "cpu_busy_fraction"),
        as_samples(facility.facility_power(spark, root), FACILITY, ["country_code", "facility_id"]),
        as_samples(facility.grid_carbon(spark, root), FACILITY, ["country_code", "facility_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def remote_profile(spark: SparkSession, root: str) -> DataFrame:
    """The remote deployment: exported gauges, busy fractions and counter
    deltas with server identity and the site's tags."""
    sites = read_table(spark, root, "sites")
    ident = [*IDENTITY_TAGS, "instance"]
    network = remote.counter_deltas_by_site(spark, root, NETWORK_EXPORTS, remote.XGE_DEVICE)
    disk = remote.counter_deltas_by_site(spark, root, DISK_BYTE_EXPORTS + DISK_OP_EXPORTS)
    gauges = as_samples(stamp_site_tags(remote.remote_power_and_fans(spark, root), sites), SERVER, [*ident, "sensor"])
    busy = as_samples(stamp_site_tags(remote.cpu_busy_by_site(spark, root), sites), SERVER, [*ident, "cpu"],
                      "cpu_busy_fraction", "cpu_busy_fraction")
    counters = as_samples(stamp_site_tags(network.unionByName(disk), sites), SERVER, [*ident, "device"])
    return gauges.unionByName(busy).unionByName(counters)


def deliver_profile(samples: DataFrame, store: str) -> DataFrame:
    """Write a profile's samples to one bucket per facility, in batches."""
    points = samples.select(F.col("tags")["facility_id"].alias("facility_id"),
                            format_line(F.col("measurement"), F.col("tags"),
                                        F.create_map(F.col("field"), F.col("value")),
                                        F.create_map().cast("map<string,string>"), F.col("ts_ns")).alias("line"))
    planned = plan_batches(points.filter(F.col("facility_id").isNotNull()), "facility_id")
    write_batches(planned, store, "facility_id")
    return planned.groupBy(F.col("facility_id").alias("bucket"), "batch_no").agg(F.count(F.lit(1)).alias("points"))
