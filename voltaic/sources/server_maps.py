"""Server-map reader: instance to server id of remote sites.

A site publishes its map as one flat JSON object; the row with the latest
``published_at`` (then largest ``map_id``) is the site's current map. The
object is read with regular expressions rather than ``from_json`` so that a
key given twice can keep its later value instead of failing the whole map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.sources.parsed import Parsed

# A JSON string, as an "unrolled loop" (no per-character recursion).
_STR = r'"([^"\\]*(?:\\.[^"\\]*)*)"'
PAIR = rf"{_STR}\s*:\s*{_STR}"


def _json_unescape(col):
    """The text of a JSON string's inside, with all its escapes resolved."""
    return F.when(~col.contains("\\"), col).otherwise(F.from_json(F.concat(F.lit('["'), col, F.lit('"]')), "array<string>")[0])


def current_maps(server_maps: DataFrame) -> DataFrame:
    """Each site's latest published map row."""
    w = Window.partitionBy("site_id").orderBy(F.col("published_at").desc(), F.col("map_id").desc())
    return server_maps.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def is_flat(body: str):
    """Whether a text is a JSON object whose every member is a string pair."""
    flat = F.regexp_replace(body, PAIR, "").rlike(r"^\s*\{[\s,]*\}\s*$")
    return F.coalesce(F.json_object_keys(body).isNotNull() & flat, F.lit(False))


def parse_server_maps(server_maps: DataFrame) -> Parsed:
    """``site_id, instance, server_id, published_at`` from the current maps."""
    cur = current_maps(server_maps)
    ok = is_flat("body")
    good = cur.filter(ok).select(
        "site_id", "map_id", "published_at",
        F.posexplode(F.arrays_zip(F.regexp_extract_all("body", F.lit(PAIR), 1).alias("k"),
                                  F.regexp_extract_all("body", F.lit(PAIR), 2).alias("v"))).alias("pos", "kv"),
    )
    rows = (good.groupBy("site_id", _json_unescape(F.col("kv.k")).alias("instance"))
                .agg(F.max_by(_json_unescape(F.col("kv.v")), F.col("pos")).alias("server_id"),
                     F.first("published_at").alias("published_at")))
    rejects = cur.filter(~ok).select("map_id", F.lit("body is not a flat JSON object of strings").alias("reason"), "body")
    return Parsed(rows.select("site_id", "instance", "server_id", "published_at"), rejects)
