"""Series-export reader (remote metrics-store exports to samples).

An export line is one JSON object ``{"metric": {labels}, "values": [...],
"timestamps": [ms...]}``. Each array position becomes one sample; label
``__name__`` is the measurement and the other labels are its tags. Epoch
milliseconds that encode a site's local wall clock are converted to UTC.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.timeconv import wall_ms_to_utc_ns
from voltaic.operators.enrich import join_dimension
from voltaic.sources.parsed import Parsed

EXPORT_SCHEMA = "struct<metric:map<string,string>,values:array<double>,timestamps:array<bigint>>"

#: Largest epoch milliseconds whose nanoseconds fit 64 bits.
MOST_MS = 9_223_000_000_000

SAMPLE_COLUMNS = ["line_id", "pos", "site_id", "polled_at", "measurement", "tags", "value", "raw_ms", "ts_ns"]


def _decoded(lines: DataFrame, measurements: Iterable[str] | None) -> DataFrame:
    src = lines.filter(F.col("line").rlike(r"\S"))
    if measurements is not None:
        names = list(measurements)
        cond = None
        for n in names:
            c = F.col("line").contains(n)
            cond = c if cond is None else cond | c
        src = src.filter(cond)
    return src.withColumn("_j", F.from_json("line", EXPORT_SCHEMA))


def _valid(j) -> "F.Column":
    return (j["metric"].isNotNull() & j["values"].isNotNull() & j["timestamps"].isNotNull()
            & (F.size(j["values"]) == F.size(j["timestamps"]))
            & j["metric"]["__name__"].isNotNull()
            & F.forall(j["values"], lambda v: v.isNotNull())
            & F.forall(j["timestamps"], lambda t: t.isNotNull() & t.between(-MOST_MS, MOST_MS)))


def parse_export_lines(lines: DataFrame, sites: DataFrame,
                       measurements: Iterable[str] | None = None,
                       first_only: bool = False) -> Parsed:
    """Parse export lines into samples, with malformed lines as rejects.

    ``lines``: ``line_id, site_id, polled_at, line``; ``sites`` supplies each
    site's ``store_time_zone``. ``measurements`` restricts the output (and
    skips decoding lines that cannot contain those names). ``first_only``
    keeps only position 0 of each block.
    """
    d = _decoded(lines, measurements)
    j = F.col("_j")
    # Invalid lines explode a NULL array and give no rows; no separate filter
    # means the JSON is decoded once.
    pairs = F.when(_valid(j), F.arrays_zip(j["values"].alias("value"), j["timestamps"].alias("raw_ms")))
    exploded = d.select(
        "line_id", "site_id", "polled_at",
        j["metric"]["__name__"].alias("measurement"),
        F.map_filter(j["metric"], lambda k, v: k != "__name__").alias("tags"),
        F.posexplode(pairs).alias("pos", "_s"),
    ).select("line_id", F.col("pos").cast("int").alias("pos"), "site_id", "polled_at", "measurement", "tags",
             F.col("_s.value").alias("value"), F.col("_s.raw_ms").alias("raw_ms"))
    if first_only:
        exploded = exploded.filter(F.col("pos") == 0)
    if measurements is not None:
        exploded = exploded.filter(F.col("measurement").isin(list(measurements)))
    zones = sites.select(F.col("site_id").alias("_zsite"), F.col("store_time_zone").alias("_zone"))
    samples = join_dimension(exploded, zones, F.col("site_id") == F.col("_zsite"), "left")
    samples = samples.withColumn("ts_ns", wall_ms_to_utc_ns("raw_ms", "_zone")).drop("_zsite", "_zone")

    j2 = F.col("_j")
    reason = (F.when(j2["metric"].isNull() & j2["values"].isNull() & j2["timestamps"].isNull(), F.lit("not a JSON export object"))
              .when(j2["metric"].isNull(), F.lit("missing metric"))
              .when(j2["values"].isNull(), F.lit("missing or non-numeric values"))
              .when(j2["timestamps"].isNull(), F.lit("missing or non-integer timestamps"))
              .when(F.size(j2["values"]) != F.size(j2["timestamps"]), F.lit("values and timestamps differ in length"))
              .when(j2["metric"]["__name__"].isNull(), F.lit("missing __name__"))
              .otherwise(F.lit("null value or time out of range")))
    rejects = d.filter(~_valid(j2) | _valid(j2).isNull()).select("line_id", reason.alias("reason"), "line")
    return Parsed(samples, rejects)


def series_entries(tags_col: str = "tags"):
    """Order-free, comparable form of a label map (usable as a grouping key)."""
    return F.array_sort(F.map_entries(F.col(tags_col)))
