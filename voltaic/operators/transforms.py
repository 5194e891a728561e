"""Row-level steps on samples and points: filters, tag and field edits,
renames, scaling and time corrections. None of them shuffles.

Samples have ``measurement, tags, field, value, ts_ns``; points have
``measurement, tags, fields, text_fields, ts_ns``. A ``scope`` (a boolean
column) limits a step to some rows; the others pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.globs import matches_any
from voltaic.functions.timeconv import NS_PER_S, NS_PER_US, floor_div, round_half_up, whole_seconds_between


def _in_scope(scope: Column | None) -> Column:
    return F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))


def measurement_is(globs: Iterable[str]) -> Column:
    """Scope: rows whose measurement matches one of ``globs``."""
    return matches_any(F.col("measurement"), globs)


def filter_measurements(df: DataFrame, globs: Iterable[str]) -> DataFrame:
    """Keep only the measurements matching ``globs``."""
    return df.filter(measurement_is(globs))


def tag_matches(tag_globs: Mapping[str, Iterable[str]]) -> Column:
    """Any listed tag matches one of its globs."""
    cond = F.lit(False)
    for tag, globs in tag_globs.items():
        cond = cond | matches_any(F.col("tags")[tag], globs)
    return cond


def keep_by_tag(df: DataFrame, tag_globs: Mapping[str, Iterable[str]], scope: Column | None = None) -> DataFrame:
    """Keep rows where any listed tag matches (rows outside ``scope`` stay)."""
    return df.filter(~_in_scope(scope) | tag_matches(tag_globs))


def drop_by_tag(df: DataFrame, tag_globs: Mapping[str, Iterable[str]], scope: Column | None = None) -> DataFrame:
    """Drop rows where a listed tag matches; rows without the tag stay."""
    return df.filter(~(_in_scope(scope) & tag_matches(tag_globs)))


def _is_points(df: DataFrame) -> bool:
    return "fields" in df.columns


def keep_fields(df: DataFrame, globs: Iterable[str], scope: Column | None = None) -> DataFrame:
    """Field allow-list; a point left without fields disappears."""
    globs = list(globs)
    if _is_points(df):
        kept = F.map_filter("fields", lambda k, v: matches_any(k, globs))
        out = df.withColumn("fields", F.when(_in_scope(scope), kept).otherwise(F.col("fields")))
        return out.filter((F.size("fields") > 0) | (F.size(F.coalesce("text_fields", F.create_map())) > 0))
    return df.filter(~_in_scope(scope) | matches_any(F.col("field"), globs))


def drop_fields(df: DataFrame, globs: Iterable[str], scope: Column | None = None) -> DataFrame:
    """Field deny-list."""
    globs = list(globs)
    if _is_points(df):
        kept = F.map_filter("fields", lambda k, v: ~matches_any(k, globs))
        out = df.withColumn("fields", F.when(_in_scope(scope), kept).otherwise(F.col("fields")))
        return out.filter((F.size("fields") > 0) | (F.size(F.coalesce("text_fields", F.create_map())) > 0))
    return df.filter(~(_in_scope(scope) & matches_any(F.col("field"), globs)))


def project_tags(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
                 scope: Column | None = None) -> DataFrame:
    """Keep only ``keep`` tags, or remove ``drop`` tags."""
    if keep is not None:
        new = F.map_filter("tags", lambda k, v: k.isin(list(keep)))
    else:
        new = F.map_filter("tags", lambda k, v: ~k.isin(list(drop or [])))
    return df.withColumn("tags", F.when(_in_scope(scope), new).otherwise(F.col("tags")))


def select_series(df: DataFrame, name: str, equals: Mapping[str, str] | None = None,
                  regexes: Mapping[str, str] | None = None) -> DataFrame:
    """Samples of measurement ``name`` whose labels equal ``equals`` and fully
    match ``regexes``."""
    cond = F.col("measurement") == name
    for k, v in (equals or {}).items():
        cond = cond & (F.col("tags")[k] == v)
    for k, r in (regexes or {}).items():
        cond = cond & F.coalesce(F.col("tags")[k].rlike(f"^(?:{r})$"), F.lit(False))
    return df.filter(cond)


def lookback(df: DataFrame, as_of_ns: int, span_ns: int = 3_600 * NS_PER_S) -> DataFrame:
    """Rows in the trailing range ``(as_of - span, as_of]``; ``as_of`` is explicit so runs repeat."""
    return df.filter((F.col("ts_ns") > as_of_ns - span_ns) & (F.col("ts_ns") <= as_of_ns))


def add_static_tags(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Stamp identity tags; a tag the row already has wins."""
    static = F.create_map(*[x for k, v in tags.items() for x in (F.lit(k), F.lit(v))])
    missing = F.map_filter(static, lambda k, v: ~F.array_contains(F.map_keys("tags"), k))
    return df.withColumn("tags", F.map_concat("tags", missing))


def rename_keys(m: Column, mapping: Mapping[str, str]) -> Column:
    """Map keys renamed by ``mapping`` (others unchanged)."""
    def rename(k, v):
        expr = k
        for old, new in mapping.items():
            expr = F.when(k == old, F.lit(new)).otherwise(expr)
        return expr
    return F.transform_keys(m, rename)


def rename_metrics(df: DataFrame, rules: Sequence[Mapping]) -> DataFrame:
    """Apply rename rules in order. A rule is a mapping with ``scope`` (a
    boolean column, default all rows) and any of ``measurement`` (new name),
    ``fields`` and ``tags`` ({old: new}). The scope is tested once, before
    the rule's replacements; a missing name is a no-op."""
    out = df
    for rule in rules:
        scope = _in_scope(rule.get("scope"))
        out = out.withColumn("_scope", scope)
        if rule.get("tags"):
            out = out.withColumn("tags", F.when(F.col("_scope"), rename_keys(F.col("tags"), rule["tags"]))
                                 .otherwise(F.col("tags")))
        if rule.get("fields"):
            if _is_points(out):
                out = out.withColumn("fields", F.when(F.col("_scope"), rename_keys(F.col("fields"), rule["fields"]))
                                     .otherwise(F.col("fields")))
            else:
                expr = F.col("field")
                for old, new in rule["fields"].items():
                    expr = F.when(F.col("field") == old, F.lit(new)).otherwise(expr)
                out = out.withColumn("field", F.when(F.col("_scope"), expr).otherwise(F.col("field")))
        if rule.get("measurement"):
            out = out.withColumn("measurement", F.when(F.col("_scope"), F.lit(rule["measurement"]))
                                 .otherwise(F.col("measurement")))
        out = out.drop("_scope")
    return out


def scale_fields(df: DataFrame, fields: Iterable[str], factor: float, scope: Column | None = None) -> DataFrame:
    """Multiply the named fields by ``factor`` (percent to fraction is 0.01)."""
    fields = list(fields)
    if _is_points(df):
        scaled = F.transform_values("fields", lambda k, v: F.when(k.isin(fields), v * F.lit(factor)).otherwise(v))
        return df.withColumn("fields", F.when(_in_scope(scope), scaled).otherwise(F.col("fields")))
    hit = _in_scope(scope) & F.col("field").isin(fields)
    return df.withColumn("value", F.when(hit, F.col("value") * F.lit(factor)).otherwise(F.col("value")))


def shift_to_utc(df: DataFrame, zone: str | Column, ts: str = "ts_ns", compat: bool = False) -> DataFrame:
    """Correct times that encode wall-clock time in ``zone`` to true UTC.

    Identity for UTC. ``compat`` reproduces the older rule: subtract the
    zone's offset at the instant obtained by reading the wall time as UTC.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    c = F.col(ts)
    sub_us = F.pmod(c, F.lit(NS_PER_US))
    as_utc = F.timestamp_micros(floor_div(c, NS_PER_US))
    if compat:
        offset_s = F.unix_seconds(F.from_utc_timestamp(as_utc, z)) - F.unix_seconds(as_utc)
        shifted = c - offset_s * F.lit(NS_PER_S)
    else:
        shifted = F.unix_micros(F.to_utc_timestamp(as_utc, z)) * F.lit(NS_PER_US) + sub_us
    return df.withColumn(ts, F.when(z.isNull() | (z == "UTC"), c).otherwise(shifted))


def valid_intervals(df: DataFrame, max_gap_s: int = 86_400, ts: str = "ts_ns", prev_ts: str = "prev_ts_ns") -> DataFrame:
    """Keep pairs whose whole-second times differ and are strictly under ``max_gap_s`` apart."""
    dt = whole_seconds_between(ts, prev_ts)
    return df.filter(F.col(prev_ts).isNotNull() & (dt != 0) & (dt < max_gap_s))


def round_event_time(df: DataFrame, precision_ns: int = NS_PER_S, ts: str = "ts_ns") -> DataFrame:
    """Round times to ``precision_ns`` (halves up), in integers."""
    return df.withColumn(ts, round_half_up(ts, precision_ns))


def merge_feeds(*dfs: DataFrame) -> DataFrame:
    """Union of feeds by column name, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def first_sample_per_block(blocks: DataFrame) -> DataFrame:
    """Keep element 0 of each exported block (``values``/``timestamps`` arrays);
    an empty block gives nothing."""
    first = blocks.withColumn("value", F.get(F.col("values"), 0)).withColumn("raw_ms", F.get(F.col("timestamps"), 0))
    return first.filter(F.col("raw_ms").isNotNull()).drop("values", "timestamps")
