"""Path-level readers: load a landed table and parse it in one call.

Each returns ``Parsed(rows, rejects)``; rejects carry the row id, a reason
and the raw text, so a data team can quarantine them instead of losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.vocabulary import GRID_FIELDS
from voltaic.sources.facility_polls import parse_polls
from voltaic.sources.grid_history import parse_grid
from voltaic.sources.line_protocol import parse_lines
from voltaic.sources.listings import pod_labels
from voltaic.sources.parsed import Parsed
from voltaic.sources.scrapes import parse_scrapes
from voltaic.sources.series_export import parse_export_lines
from voltaic.sources.server_maps import parse_server_maps
from voltaic.sources.spread import EXPORTS_PER_TASK, PAGES_PER_TASK, spread


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_line_protocol(spark: SparkSession, path: str, measurements=None) -> Parsed:
    """Agent lines (``offset, agent, received_at, line``) to points."""
    return parse_lines(spread(_table(spark, path)), measurements=measurements)


def read_series_export(spark: SparkSession, path: str, sites_path: str, measurements=None,
                       first_only: bool = False) -> Parsed:
    """Export lines to UTC samples; ``sites_path`` gives each site's store time zone."""
    return parse_export_lines(spread(_table(spark, path), EXPORTS_PER_TASK), _table(spark, sites_path), measurements, first_only)


def read_metric_scrapes(spark: SparkSession, path: str, agents_path: str | None = None, names=None) -> Parsed:
    """Stored scrape pages to samples, with the agent's server id when ``agents_path`` is given."""
    agents = _table(spark, agents_path) if agents_path else None
    return parse_scrapes(spread(_table(spark, path), PAGES_PER_TASK), agents, names)


def read_facility_items(spark: SparkSession, path: str) -> Parsed:
    """Facility poll responses to ``(key, clock, value)`` items."""
    return parse_polls(_table(spark, path))


def read_grid_history(spark: SparkSession, path: str, data_type: str | None = None) -> Parsed:
    """Grid responses to hourly entries, optionally of one data type, with the output field name."""
    parsed = parse_grid(_table(spark, path))
    rows = parsed.rows
    if data_type is not None:
        rows = rows.filter(F.col("data_type") == data_type)
    field = F.lit(None).cast("string")
    for dt, (_key, name) in GRID_FIELDS.items():
        field = F.when(F.col("data_type") == dt, F.lit(name)).otherwise(field)
    return Parsed(rows.withColumn("field", field), parsed.rejects)


def read_pod_labels(spark: SparkSession, path: str) -> DataFrame:
    """Container listings to the pod dimension (current labels per pod)."""
    return pod_labels(_table(spark, path))


def read_server_map(spark: SparkSession, path: str) -> Parsed:
    """Published server maps to ``site_id, instance, server_id`` of each site's current map."""
    return parse_server_maps(_table(spark, path))
