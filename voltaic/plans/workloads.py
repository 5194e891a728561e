"""Energy and carbon of workloads and sites: GPU energy by pod, server
footprints by container namespace, and daily emissions of every site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_HOUR, NS_PER_S, floor_to, ts_to_ns, utc_date
from voltaic.operators.dedupe import pick
from voltaic.operators.enrich import join_dimension
from voltaic.operators.series import link_series
from voltaic.operators.spans import join_spans
from voltaic.operators.vocabulary import POWER_EXPORT
from voltaic.plans.containers import cpu_counter_samples, load_pod_labels, pod_id_of
from voltaic.plans.facility import load_grid_history
from voltaic.plans.host import POWER_SENSOR, exact_sum, parsed_points
from voltaic.plans.remote import export_samples
from voltaic.sources.tables import read_table

MAX_SPAN_NS = 86_400 * NS_PER_S
JOULES_PER_KWH = 3_600_000.0
NAMESPACE_LABEL = "io.kubernetes.pod.namespace"


def energy_spans(readings: DataFrame, keys: list[str], prefer=()) -> DataFrame:
    """Each power reading (``watts``) up to the next one of its ``keys``, as ``joules``; spans of a day or more are silences."""
    linked = link_series(readings, keys, previous=False, following=True, prefer=list(prefer))
    span = F.col("next_ts_ns") - F.col("ts_ns")
    return (linked.filter(F.col("next_ts_ns").isNotNull() & (span < F.lit(MAX_SPAN_NS)))
                  .withColumn("joules", F.col("watts") * span / F.lit(float(NS_PER_S))))


def split_by_share(whole: DataFrame, parts: DataFrame, keys: list[str], weight: str, amounts: list[str]) -> DataFrame:
    """Split the ``amounts`` of each row of ``whole`` over its ``parts`` in proportion to ``weight``.

    ``parts`` has ``keys``, ``weight`` and columns that name a part. A row
    without positive weights stays whole, with NULL for those, so the amounts
    always add up to what they were.
    """
    joined = whole.join(parts.filter(F.col(weight) > 0), keys, "left")
    share = F.coalesce(F.col(weight) / F.sum(weight).over(Window.partitionBy(*keys)), F.lit(1.0))
    return joined.withColumn("_share", share).withColumns({a: F.col(a) * F.col("_share") for a in amounts}).drop("_share", weight)


def gpu_spans(spark: SparkSession, root: str) -> DataFrame:
    """Energy between consecutive power readings of each GPU: ``agent, gpu_uuid, ts_ns, next_ts_ns, joules``."""
    p = parsed_points(spark, root, ["nvidia_smi"])
    readings = p.select("agent", F.col("tags")["uuid"].alias("gpu_uuid"), "ts_ns", "offset", F.col("fields")["power_draw"].alias("watts"))
    readings = readings.filter("gpu_uuid is not null and watts is not null")
    return energy_spans(readings, ["agent", "gpu_uuid"], [F.col("offset").asc()]).drop("offset", "watts")


def gpu_energy_split(spans: DataFrame, processes: DataFrame) -> DataFrame:
    """GPU spans split over the pods whose processes were sampled within them, by compute time.

    Rows that repeat a sample under a new id count once. Spans in which no
    process computed, and processes outside any pod, have a NULL ``pod_id``.
    """
    gpu = ["agent", "gpu_uuid"]
    seen = processes.dropDuplicates([c for c in processes.columns if c != "sample_id"])
    seen = seen.select(*gpu, ts_to_ns("sampled_at").alias("sampled_ns"), pod_id_of("cgroup").alias("pod_id"), F.coalesce("sm_percent", F.lit(0)).alias("busy"))
    inside = join_spans(seen, spans.select(*gpu, "ts_ns", "next_ts_ns"), gpu, "sampled_ns", "ts_ns", "next_ts_ns")
    used = inside.groupBy(*gpu, "ts_ns", "pod_id").agg(F.sum("busy").alias("busy"))
    return split_by_share(spans, used, [*gpu, "ts_ns"], "busy", ["joules"])


def gpu_energy_by_pod(spark: SparkSession, root: str) -> DataFrame:
    """Daily GPU energy per server and pod, by its processes' share of compute time."""
    split = gpu_energy_split(gpu_spans(spark, root), read_table(spark, root, "gpu_processes"))
    daily = split.groupBy("agent", utc_date("ts_ns").alias("date"), "pod_id").agg((exact_sum("joules") / F.lit(JOULES_PER_KWH)).alias("energy_kwh"))
    return daily.filter(F.col("energy_kwh") > 0)


def hourly_intensity(history: DataFrame) -> DataFrame:
    """Latest polled carbon intensity (g/kWh) per site and hour: ``site_id, hour_ns, intensity``."""
    known = history.filter((F.col("data_type") == "carbon-intensity") & F.col("value").isNotNull()).withColumn("hour_ns", floor_to("ts_ns", NS_PER_HOUR))
    return pick(known.withColumnRenamed("value", "intensity"), ["site_id", "hour_ns"], F.struct("polled_at", "response_id"), ["intensity"], largest=True)


def with_emissions(spans: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``covered`` (joules of hours with a known intensity) and ``emitted`` (those times the intensity) to spans with a ``site_id``."""
    grid = hourly_intensity(history).select(F.col("site_id").alias("_site"), "hour_ns", "intensity")
    placed = spans.withColumn("_hour", floor_to("ts_ns", NS_PER_HOUR))
    joined = join_dimension(placed, grid, (F.col("site_id") == F.col("_site")) & (F.col("_hour") == F.col("hour_ns")), "left")
    return (joined.withColumn("covered", F.when(F.col("intensity").isNotNull(), F.col("joules")).otherwise(0.0))
                  .withColumn("emitted", F.coalesce(F.col("joules") * F.col("intensity"), F.lit(0.0)))
                  .drop("_site", "_hour", "hour_ns", "intensity"))


def footprint_columns() -> list:
    """Sums of spans that ``with_emissions`` made."""
    kwh = lambda column: exact_sum(column) / F.lit(JOULES_PER_KWH)
    return [kwh("joules").alias("energy_kwh"), kwh("covered").alias("covered_kwh"), kwh("emitted").alias("carbon_grams")]


def meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Power-meter readings of host agents: ``agent, server_id, ts_ns, offset, watts``."""
    p = parsed_points(spark, root, ["ipmi_sensor"]).filter(F.col("tags")["name"] == POWER_SENSOR)
    return p.select("agent", F.col("tags")["server_id"].alias("server_id"), "ts_ns", "offset", F.col("fields")["value"].alias("watts")).filter("watts is not null")


def with_site(readings: DataFrame, agents: DataFrame) -> DataFrame:
    dim = agents.select(F.col("agent").alias("_agent"), "site_id")
    return join_dimension(readings, dim, F.col("agent") == F.col("_agent"), "left").drop("_agent")


def fleet_carbon_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy and emissions of every site, whether agents or a remote store report its servers."""
    agents, history = read_table(spark, root, "agents"), load_grid_history(spark, root)
    host = pick(meter_readings(spark, root).filter("server_id is not null"), ["server_id", "ts_ns"], F.col("offset"), ["agent", "watts"])
    host = with_site(host, agents).select(F.struct(F.lit(None).cast("string").alias("site"), F.col("server_id").alias("name")).alias("server"), "site_id", "ts_ns", "watts")
    remote = export_samples(spark, root, [POWER_EXPORT]).withColumn("instance", F.col("tags")["instance"]).filter("instance is not null and site_id is not null")
    remote = latest_samples(remote).select(F.struct(F.col("site_id").alias("site"), F.col("instance").alias("name")).alias("server"), "site_id", "ts_ns", F.col("value").alias("watts"))
    spans = energy_spans(host.filter("site_id is not null").unionByName(remote), ["server"])
    return with_emissions(spans, history).groupBy("site_id", utc_date("ts_ns").alias("date")).agg(F.countDistinct("server").alias("servers"), *footprint_columns())


def latest_samples(samples: DataFrame) -> DataFrame:
    """One exported power sample per server and time: the latest poll's."""
    return pick(samples, ["site_id", "instance", "ts_ns"], F.struct("polled_at", "line_id", -F.col("pos")), ["value"], largest=True)


def pod_cpu_daily(samples: DataFrame) -> DataFrame:
    """CPU seconds per agent, UTC date and pod from all-CPU counters; falls (restarts) count as nothing."""
    s = samples.filter(F.col("cpu") == "total").withColumn("pod_id", pod_id_of()).filter("pod_id is not null")
    linked = link_series(s.select("agent", "id", "pod_id", "ts_ns", "value", "scrape_id", "sample_no"), ["agent", "id"], carry=["value"],
                         prefer=[F.col("scrape_id").asc(), F.col("sample_no").asc()])
    used = linked.filter("prev_value is not null").withColumn("used", F.greatest(F.col("value") - F.col("prev_value"), F.lit(0.0)))
    return used.groupBy("agent", utc_date("ts_ns").alias("date"), "pod_id").agg(exact_sum("used").alias("cpu_s"))


def workload_carbon_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy and emissions per container namespace, each server's split by its pods' CPU seconds.

    Both sides are daily totals before they meet. What runs in no known pod,
    and servers without containers, make up the row without a namespace.
    """
    spans = energy_spans(meter_readings(spark, root).drop("server_id"), ["agent"], [F.col("offset").asc()])
    spans = with_emissions(with_site(spans, read_table(spark, root, "agents")), load_grid_history(spark, root))
    daily = spans.groupBy("agent", utc_date("ts_ns").alias("date")).agg(*footprint_columns())
    names = load_pod_labels(spark, root).select(F.col("pod_id").alias("_pod"), F.col("labels")[NAMESPACE_LABEL].alias("namespace"))
    used = join_dimension(pod_cpu_daily(cpu_counter_samples(spark, root)), names, F.col("pod_id") == F.col("_pod"), "left")
    used = used.groupBy("agent", "date", "namespace").agg(exact_sum("cpu_s").alias("cpu_s"))
    amounts = ["energy_kwh", "covered_kwh", "carbon_grams"]
    split = split_by_share(daily, used, ["agent", "date"], "cpu_s", amounts)
    return split.groupBy("namespace", "date").agg(*[F.sum(a).alias(a) for a in amounts]).filter(F.col("energy_kwh") > 0)
