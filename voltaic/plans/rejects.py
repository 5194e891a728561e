"""Everything unreadable in the landed telemetry, in one table.

A reject names its table, the row's id and, where one row holds many pieces,
the piece's position. Arrays are decoded element by element, so a bad element
neither hides its neighbours nor shifts their positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import fresh_path
from voltaic.sources.facility_polls import DECIMAL, INTEGER
from voltaic.sources.grid_history import entry_time
from voltaic.sources.line_protocol import parse_lines
from voltaic.sources.scrapes import parse_scrapes
from voltaic.sources.series_export import parse_export_lines
from voltaic.sources.server_maps import is_flat
from voltaic.sources.spread import EXPORTS_PER_TASK, PAGES_PER_TASK, spread
from voltaic.sources.tables import read_table

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:?[0-9]{2}.*)?$"


def as_rejects(df: DataFrame, source: str, row_id: str, payload: str, part: str | None = None) -> DataFrame:
    """``df`` with ``reason`` in the common shape; without ``part`` the whole value is meant."""
    number = F.lit(0) if part is None else F.col(part)
    return df.select(F.lit(source).alias("source"), F.col(row_id).cast("long").alias("row_id"), number.cast("int").alias("part"),
                     F.col(payload).alias("payload"), F.col("reason").alias("reason"))


def array_rejects(df: DataFrame, source: str, row_id: str, payload: str, array: str, reason: Column | None = None) -> DataFrame:
    """Values without a JSON array ``array``, and its elements (JSON text ``piece``) for which ``reason`` isn't NULL."""
    items = F.from_json(payload, f"struct<{array}:array<string>>")[array]
    decoded = df.select(row_id, payload, items.alias("_items"))
    whole = decoded.filter(F.col("_items").isNull()).withColumn("reason", F.lit(f"no array '{array}'"))
    rejects = as_rejects(whole, source, row_id, payload)
    if reason is None:
        return rejects
    pieces = decoded.select(row_id, F.posexplode("_items").alias("_at", "piece"))
    pieces = pieces.withColumn("part", F.col("_at") + 1).withColumn("piece", F.coalesce("piece", F.lit("null"))).withColumn("reason", reason)
    return rejects.unionByName(as_rejects(pieces.filter("reason is not null"), source, row_id, "piece", "part"))


def item_fault() -> Column:
    """What makes a facility item unreadable."""
    item = F.from_json("piece", "struct<key_:string,lastclock:string,lastvalue:string>")
    lacks = lambda text, pattern: ~F.coalesce(text.rlike(pattern), F.lit(False))
    return (F.when(item["key_"].isNull(), F.lit("item without key_"))
             .when(lacks(item["lastvalue"], DECIMAL), F.lit("lastvalue is not a decimal number"))
             .when(lacks(item["lastclock"], INTEGER), F.lit("lastclock is not an integer")))


def entry_fault() -> Column:
    """What makes an entry of a grid history unreadable."""
    time = F.from_json("piece", "struct<datetime:string>")["datetime"]
    known = F.coalesce(time.rlike(ISO_TIME) & entry_time(time).isNotNull(), F.lit(False))
    return F.when(~known, F.lit("no ISO 8601 datetime"))


def collect_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``source, row_id, part, payload, reason`` of all unreadable pieces of the seven raw tables."""
    table = lambda name: read_table(spark, root, name)
    lines = spread(table("agent_lines"))
    blank = lines.filter((F.trim("line") == "") & (F.col("line") != "")).withColumn("reason", F.lit("only white space"))
    maps = table("server_maps").filter(~is_flat("body")).withColumn("reason", F.lit("not an object of texts"))
    parts = [
        as_rejects(parse_lines(lines).rejects, "agent_lines", "offset", "line"),
        as_rejects(blank, "agent_lines", "offset", "line"),
        as_rejects(parse_export_lines(spread(table("export_lines"), EXPORTS_PER_TASK), table("sites")).rejects, "export_lines", "line_id", "line"),
        as_rejects(parse_scrapes(spread(table("metric_scrapes"), PAGES_PER_TASK)).rejects, "metric_scrapes", "scrape_id", "text", "sample_no"),
        as_rejects(maps, "server_maps", "map_id", "body"),
        array_rejects(table("container_listings"), "container_listings", "listing_id", "body", "containers"),
        array_rejects(table("facility_polls"), "facility_polls", "poll_id", "response", "result", item_fault()),
        array_rejects(table("grid_responses"), "grid_responses", "response_id", "body", "history", entry_fault()),
    ]
    return reduce(DataFrame.unionByName, parts)


def rejected_inputs(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """All rejects, written to the new folder ``table`` (by default in the work folder) and read back."""
    path = table or fresh_path(spark, "rejects")
    found = collect_rejects(spark, root)
    found.write.parquet(path)
    return spark.read.parquet(path)
