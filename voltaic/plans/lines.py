"""Jobs over agent lines as points: loading, time rounding, suppression of
unchanged points, export back to line protocol and batched delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_S, round_half_up
from voltaic.operators.suppress import suppress_unchanged
from voltaic.plans.host import agent_points
from voltaic.sources.line_protocol import parse_lines
from voltaic.sources.parsed import Parsed
from voltaic.sources.sinks import format_line, plan_batches, write_batches
from voltaic.sources.spread import spread
from voltaic.sources.tables import read_table

SUPPRESS_INTERVAL_S = 600


def load_line_protocol_parsed(spark: SparkSession, root: str) -> Parsed:
    return parse_lines(spread(read_table(spark, root, "agent_lines")))


def load_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Agent lines parsed into typed points (unparseable lines quarantined)."""
    return load_line_protocol_parsed(spark, root).rows.select(
        "offset", "agent", "measurement", "tags", "fields", "text_fields", "ts_ns")


def round_collection_times(spark: SparkSession, root: str) -> DataFrame:
    """Collection times rounded to whole seconds (halves up), in integers."""
    p = agent_points(spark, root)
    return p.select("offset", "ts_ns", round_half_up("ts_ns", NS_PER_S).alias("rounded_ts_ns"))


def suppress_unchanged_points(spark: SparkSession, root: str) -> DataFrame:
    """Points that differ from their series' last emitted point, or come ten
    minutes or more after it."""
    p = agent_points(spark, root)
    p = p.withColumn("_series_tags", F.to_json(F.array_sort(F.map_entries(F.col("tags")))))
    content = F.struct(F.array_sort(F.map_entries(F.col("fields"))).alias("f"),
                       F.array_sort(F.map_entries(F.col("text_fields"))).alias("t"))
    p = p.select("offset", "measurement", "server_id", "ts_ns", "_series_tags",
                 F.to_json(content).alias("_content"))
    kept = suppress_unchanged(p, ["measurement", "_series_tags"], F.col("_content"),
                              prefer=[F.col("offset").asc()], interval_s=SUPPRESS_INTERVAL_S)
    return kept.select("offset", "measurement", "server_id", "ts_ns")


def export_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Parsed points written back as line-protocol text that parses to the same point."""
    p = load_line_protocol_parsed(spark, root).rows
    return p.select("offset", format_line(F.col("measurement"), F.col("tags"), F.col("fields"),
                                          F.col("text_fields"), F.col("ts_ns")).alias("line"))


def facility_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed lines that carry ``facility_id``, as ``facility_id, line``."""
    lines = spread(read_table(spark, root, "agent_lines")).dropDuplicates(["line"])
    p = parse_lines(lines, keep=("offset",)).rows
    return (p.withColumn("facility_id", F.col("tags")["facility_id"]).filter(F.col("facility_id").isNotNull())
             .select("facility_id", format_line(F.col("measurement"), F.col("tags"), F.col("fields"),
                                                F.col("text_fields"), F.col("ts_ns")).alias("line")))


def deliver_batched(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Points delivered to one bucket per facility in batches of at most 1000.

    Returns one row per batch (bucket, batch_no, points). With ``store``
    the batches are also written there, one folder per bucket and batch.
    """
    planned = plan_batches(facility_points(spark, root), "facility_id")
    if store is not None:
        write_batches(planned, store, "facility_id")
    return planned.groupBy(F.col("facility_id").alias("bucket"), "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("points"))
