"""Dimension lookups: joins of facts to small reference tables.

Dimensions (sites, agents, server maps, pod labels) grow with the fleet, not
with the telemetry, so they are normally broadcast. ``join_dimension``
broadcasts only after checking the row count against a bound; above it the
join is left to the planner (sort-merge, or a broadcast chosen by adaptive
execution from the real shuffle size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension row is a handful of short strings or a small label map, so
# this keeps a broadcast well under a few hundred megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                   how: str = "left", max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` when it is provably small."""
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def attach_server_id(samples: DataFrame, servers: DataFrame, site_col: str = "site_id",
                     instance_col: str = "instance", unknown: str = "unknown_server") -> DataFrame:
    """Look up ``server_id`` by site and instance; a miss gives ``unknown``.

    ``servers`` has columns ``site_id, instance, server_id`` (one current
    map per site). The result replaces any existing ``server_id`` column.
    """
    dim = servers.select(F.col("site_id").alias("_map_site"), F.col("instance").alias("_map_instance"),
                         F.col("server_id").alias("_map_server"))
    base = samples.drop("server_id") if "server_id" in samples.columns else samples
    cond = (F.col(site_col) == F.col("_map_site")) & (F.col(instance_col) == F.col("_map_instance"))
    joined = join_dimension(base, dim, cond, "left")
    return joined.withColumn("server_id", F.coalesce(F.col("_map_server"), F.lit(unknown))) \
                 .drop("_map_site", "_map_instance", "_map_server")


def stamp_site_tags(df: DataFrame, sites: DataFrame, site_col: str = "site_id") -> DataFrame:
    """Add the site's ``country_code``, ``facility_id`` and ``crawler_rack_id``."""
    dim = sites.select(F.col("site_id").alias("_site"), "country_code", "facility_id",
                       F.col("crawler_rack_id").alias("rack_id"))
    dropped = [c for c in ("country_code", "facility_id", "rack_id") if c in df.columns]
    joined = join_dimension(df.drop(*dropped), dim, F.col(site_col) == F.col("_site"), "left")
    return joined.drop("_site")


POD_CGROUP = r"cri-containerd-([^.]*)\.scope"


def enrich_pod_labels(df: DataFrame, pods: DataFrame, id_col: str = "id", labels_col: str = "tags"):
    """Merge the labels of each row's pod (first ``cri-containerd-<pod>.scope``
    in ``id_col``) into ``labels_col``; pod labels win. Rows without an id, a
    match or a known pod are returned separately as rejects."""
    pod = F.when(F.col(id_col).rlike(POD_CGROUP), F.regexp_extract(F.col(id_col), POD_CGROUP, 1))
    rows = df.withColumn("pod_id", pod)
    dim = pods.select(F.col("pod_id").alias("_pod"), F.col("labels").alias("_pod_labels"))
    joined = join_dimension(rows, dim, F.col("pod_id") == F.col("_pod"), "left")
    keys = F.map_keys(F.col("_pod_labels"))
    merged = F.map_concat(F.map_filter(F.col(labels_col), lambda k, v: ~F.array_contains(keys, k)),
                          F.col("_pod_labels"))
    good = joined.filter(F.col("_pod").isNotNull()).withColumn(labels_col, merged).drop("_pod", "_pod_labels")
    rejects = joined.filter(F.col("_pod").isNull()).drop("_pod", "_pod_labels")
    return good, rejects


def map_facility_items(items: DataFrame, prefixes: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Items whose key is ``<site prefix>_<suffix>`` for a known suffix, with
    the suffix's output ``field``; other items are ignored."""
    dim = prefixes.select(F.col("site_id").alias("_site"), "item_prefix")
    j = join_dimension(items, dim, F.col("site_id") == F.col("_site"), "inner").drop("_site")
    suffix = F.when(F.col("key").startswith(F.concat(F.col("item_prefix"), F.lit("_"))),
                    F.expr("substring(key, length(item_prefix) + 2)"))
    field = F.lit(None).cast("string")
    for s, f in mapping.items():
        field = F.when(suffix == s, F.lit(f)).otherwise(field)
    return j.withColumn("field", field).filter(F.col("field").isNotNull())
