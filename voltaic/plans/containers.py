"""Jobs over container metric scrapes and container listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.timeconv import seconds_between
from voltaic.operators.enrich import join_dimension
from voltaic.operators.series import link_series
from voltaic.operators.suppress import suppress_unchanged
from voltaic.sources.listings import pod_labels
from voltaic.sources.parsed import Parsed
from voltaic.sources.scrapes import parse_scrapes
from voltaic.sources.spread import PAGES_PER_TASK, spread
from voltaic.sources.tables import read_table

CPU_COUNTER = "container_cpu_usage_seconds_total"
POD_CGROUP = r"cri-containerd-([^.]*)\.scope"
# Unchanged counter values are suppressed unless this much time has passed.
SUPPRESS_INTERVAL_S = 600


def load_metric_scrapes_parsed(spark: SparkSession, root: str) -> Parsed:
    scrapes = spread(read_table(spark, root, "metric_scrapes"), PAGES_PER_TASK)
    return parse_scrapes(scrapes, read_table(spark, root, "agents"))


def load_metric_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample line of every scraped page, with type and agent identity."""
    return load_metric_scrapes_parsed(spark, root).rows


def load_pod_labels(spark: SparkSession, root: str) -> DataFrame:
    """The pod dimension: current labels per pod sandbox."""
    return pod_labels(read_table(spark, root, "container_listings"))


def cpu_counter_samples(spark: SparkSession, root: str) -> DataFrame:
    """Container CPU-second counter samples with series columns ``id`` and ``cpu``."""
    scrapes = spread(read_table(spark, root, "metric_scrapes"), PAGES_PER_TASK)
    rows = parse_scrapes(scrapes, read_table(spark, root, "agents"), names=[CPU_COUNTER]).rows
    return rows.withColumn("id", F.col("tags")["id"]).withColumn("cpu", F.col("tags")["cpu"])


def busy_fractions(samples: DataFrame) -> DataFrame:
    """Busy fraction between consecutive emitted samples of each cgroup and CPU.

    Per series and time the smallest scrape id wins; unchanged repeats are
    suppressed (see ``suppress_unchanged``); each emitted sample with an
    emitted predecessor gives ``(value - previous) / seconds``.
    """
    keys = ["server_id", "id", "cpu"]
    prefer = [F.col("scrape_id").asc(), F.col("sample_no").asc()]
    kept = suppress_unchanged(samples, keys, F.col("value"), prefer=prefer, interval_s=SUPPRESS_INTERVAL_S)
    linked = link_series(kept, keys, carry=["value"], dedupe=False)
    linked = linked.filter(F.col("prev_ts_ns").isNotNull())
    rate = (F.col("value") - F.col("prev_value")) / seconds_between("ts_ns", "prev_ts_ns")
    return linked.withColumn("cpu_busy_fraction", rate)


def container_cpu_busy(spark: SparkSession, root: str) -> DataFrame:
    """Busy fraction of each container cgroup and CPU, unchanged repeats suppressed."""
    s = cpu_counter_samples(spark, root).select("scrape_id", "sample_no", "server_id", "id", "cpu", "ts_ns", "value")
    return busy_fractions(s).select("server_id", "id", "cpu", "prev_ts_ns", "ts_ns", "cpu_busy_fraction")


def pod_id_of(id_col: str = "id"):
    """First ``cri-containerd-<pod>.scope`` match in a cgroup id, else NULL."""
    pod = F.regexp_extract(F.col(id_col), POD_CGROUP, 1)
    return F.when(F.col(id_col).rlike(POD_CGROUP), pod)


def merge_labels(sample_labels: str, pod_labels_col: str):
    """Sample labels merged with pod labels; a pod label replaces a same-named one."""
    pod = F.coalesce(F.col(pod_labels_col), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(F.col(sample_labels), lambda k, v: ~F.array_contains(F.map_keys(pod), k))
    return F.map_concat(kept, pod)


def container_cpu_by_pod_parsed(spark: SparkSession, root: str) -> Parsed:
    s = cpu_counter_samples(spark, root).select("scrape_id", "sample_no", "server_id", "id", "cpu", "ts_ns",
                                                "value", "tags")
    rates = busy_fractions(s).withColumn("pod_id", pod_id_of())
    pods = load_pod_labels(spark, root).select(F.col("pod_id").alias("_pod"), F.col("labels").alias("_pod_labels"))
    joined = join_dimension(rates, pods, F.col("pod_id") == F.col("_pod"), "left")
    good = joined.filter(F.col("_pod").isNotNull()).select(
        "server_id", "id", "cpu", "ts_ns", "pod_id", "cpu_busy_fraction",
        merge_labels("tags", "_pod_labels").alias("labels"))
    reason = (F.when(F.col("id").isNull(), F.lit("no cgroup id"))
               .when(F.col("pod_id").isNull(), F.lit("cgroup of no pod"))
               .otherwise(F.lit("unknown pod")))
    rejects = joined.filter(F.col("_pod").isNull()).select("scrape_id", "sample_no", reason.alias("reason"),
                                                            "server_id", "id", "cpu", "ts_ns")
    return Parsed(good, rejects)


def container_cpu_by_pod(spark: SparkSession, root: str) -> DataFrame:
    """Container busy fractions labelled with their pod's labels (known pods only)."""
    return container_cpu_by_pod_parsed(spark, root).rows


def lookup_pod_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pod label map for every scraped container CPU sample (NULL when unknown)."""
    s = cpu_counter_samples(spark, root).withColumn("pod_id", pod_id_of())
    pods = load_pod_labels(spark, root).select(F.col("pod_id").alias("_pod"), F.col("labels"))
    joined = join_dimension(s.select("scrape_id", "sample_no", "pod_id"), pods, F.col("pod_id") == F.col("_pod"), "left")
    return joined.select("scrape_id", "sample_no", "pod_id", "labels")
