"""Container-listing reader: the pod dimension (pod sandbox id to labels)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_SCHEMA = "struct<containers:array<struct<podSandboxId:string,labels:map<string,string>>>>"


def pod_mentions(listings: DataFrame) -> DataFrame:
    """One row per container with a pod id: ``pod_id, agent, listed_at, listing_id, pos, labels``."""
    j = F.from_json("body", LISTING_SCHEMA)
    exploded = listings.select("listing_id", "agent", "listed_at",
                               F.posexplode(j["containers"]).alias("pos", "c"))
    return exploded.filter(F.col("c.podSandboxId").isNotNull() & (F.col("c.podSandboxId") != "")).select(
        F.col("c.podSandboxId").alias("pod_id"), "agent", "listed_at", "listing_id", "pos",
        F.coalesce(F.col("c.labels"), F.create_map().cast("map<string,string>")).alias("labels"))


def pod_labels(listings: DataFrame) -> DataFrame:
    """Current labels per pod: the latest listing that mentions it (then the
    largest listing id), and within it the last such container."""
    m = pod_mentions(listings)
    rank = F.struct("listed_at", "listing_id", "pos")
    best = F.max_by(F.struct("agent", "listed_at", "labels"), rank)
    return m.groupBy("pod_id").agg(best.alias("_b")).select("pod_id", "_b.agent", "_b.listed_at", "_b.labels")
