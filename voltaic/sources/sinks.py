"""Writers: line-protocol text, measurement points and batched delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import lineproto as lp
from voltaic.operators.enrich import join_dimension

BATCH_SIZE = 1000
# A facility's points are spread over ceil(points / this) delivery tasks, so
# one very large facility does not end up in a single task.
POINTS_PER_TASK = 200_000


def format_line(measurement: Column, tags: Column, fields: Column, text_fields: Column, ts_ns: Column) -> Column:
    """One line-protocol line; tags are written in key order, fields joined by commas.

    Names and tag values are escaped; numbers are written in Spark's double
    spelling (which the reader accepts), text fields as quoted strings.
    """
    tag_part = F.array_join(F.transform(F.array_sort(F.map_entries(tags)),
                                        lambda e: F.concat(F.lit(","), lp.escape_token(e["key"]), F.lit("="),
                                                           lp.escape_token(e["value"]))), "")
    num = F.transform(F.map_entries(F.coalesce(fields, F.create_map().cast("map<string,double>"))),
                      lambda e: F.concat(lp.escape_token(e["key"]), F.lit("="), e["value"].cast("string")))
    txt = F.transform(F.map_entries(F.coalesce(text_fields, F.create_map().cast("map<string,string>"))),
                      lambda e: F.concat(lp.escape_token(e["key"]), F.lit("="), lp.quote_string(e["value"])))
    field_part = F.array_join(F.concat(num, txt), ",")
    return F.concat(lp.escape_measurement(measurement), tag_part, F.lit(" "), field_part, F.lit(" "),
                    ts_ns.cast("string"))


def to_points(df: DataFrame, measurement: str, tag_cols: Sequence[str], field_col: str, value_col: str,
              ts_col: str = "ts_ns", extra_tags: dict[str, str] | None = None) -> DataFrame:
    """Rows in the common vocabulary as points of one ``measurement``.

    Each row becomes a point whose tags are ``tag_cols`` (NULLs left out)
    plus ``extra_tags``, with the single field named by ``field_col``. The
    row's own columns stay, unless a column of the point has their name.
    """
    pairs = [F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in tag_cols]
    pairs += [F.struct(F.lit(k).alias("k"), F.lit(v).alias("v")) for k, v in (extra_tags or {}).items()]
    tags = F.map_from_entries(F.filter(F.array(*pairs), lambda p: p["v"].isNotNull())) if pairs \
        else F.create_map().cast("map<string,string>")
    return df.withColumns({"measurement": F.lit(measurement), "tags": tags,
                           "fields": F.create_map(F.col(field_col), F.col(value_col).cast("double")),
                           "text_fields": F.create_map().cast("map<string,string>"),
                           "ts_ns": F.col(ts_col)})


def points_as_lines(points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``points`` (measurement, tags, fields, text_fields, ts_ns) as ``line`` text, after the columns to ``keep``."""
    return points.select(*keep, format_line(F.col("measurement"), F.col("tags"), F.col("fields"),
                                     F.col("text_fields"), F.col("ts_ns")).alias("line"))


def write_line_protocol(points: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write points as text files, one point per line."""
    points_as_lines(points).write.mode(mode).text(path)


def plan_batches(points: DataFrame, bucket_col: str, batch_size: int = BATCH_SIZE,
                 points_per_task: int = POINTS_PER_TASK) -> DataFrame:
    """Assign every point a ``(bucket, batch_no)`` with at most ``batch_size``
    points per batch.

    A bucket is split into ``ceil(n / points_per_task)`` salted slices by a
    hash of the line text; batches are cut inside a slice and numbered
    1, 2, ... per bucket by a window over the (small) table of batches, so
    no step sees a whole large bucket at once. The assignment is a pure
    function of the data, which makes a retried delivery idempotent.
    """
    sizes = points.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    sized = join_dimension(points, sizes, bucket_col, "inner")
    slices = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(points_per_task))).cast("long")
    salted = sized.withColumn("_slice", F.pmod(F.xxhash64("line"), slices))
    w = Window.partitionBy(bucket_col, "_slice").orderBy("line")
    cut = salted.withColumn("_chunk", F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)))
    batches = cut.groupBy(bucket_col, "_slice", "_chunk").agg(F.count(F.lit(1)).alias("points"))
    wb = Window.partitionBy(bucket_col).orderBy("_slice", "_chunk")
    numbered = batches.withColumn("batch_no", F.row_number().over(wb).cast("int"))
    return cut.join(numbered.select(bucket_col, "_slice", "_chunk", "batch_no"), [bucket_col, "_slice", "_chunk"]) \
              .drop("_n", "_slice", "_chunk")


def deliver(planned: DataFrame, bucket_col: str, send: Callable[[str, int, list[str]], None]) -> None:
    """Call ``send(bucket, batch_no, lines)`` once per batch, on the executors.

    Rows of a batch are brought together by a shuffle on the batch key; a
    task retry re-sends whole batches with the same key, so a store that
    keys writes by (bucket, batch_no) receives every point exactly once.
    """
    grouped = planned.repartition(bucket_col, "batch_no").sortWithinPartitions(bucket_col, "batch_no")

    def run(rows):
        current, lines = None, []
        for row in rows:
            key = (row[bucket_col], row["batch_no"])
            if key != current and current is not None:
                send(current[0], current[1], lines)
                lines = []
            current = key
            lines.append(row["line"])
        if current is not None:
            send(current[0], current[1], lines)

    grouped.select(bucket_col, "batch_no", "line").foreachPartition(run)


def write_batches(planned: DataFrame, path: str, bucket_col: str) -> None:
    """File-based store: each batch lands in ``bucket=<b>/batch_no=<n>``.

    Only the batches of this call are replaced: a rerun does not duplicate
    them, and earlier deliveries of other buckets and batches stay.
    """
    (planned.select(F.col(bucket_col).alias("bucket"), "batch_no", "line")
            .repartition("bucket", "batch_no")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_no").text(path))
