"""Line-protocol reader (agent lines to typed points).

Each raw line becomes one point ``(measurement, tags, fields, text_fields,
ts_ns)``; numeric fields land in ``fields`` as doubles, strings and booleans
in ``text_fields``. Empty lines and ``#`` comments are skipped silently;
every other line that does not parse goes to the rejects with a reason.
The whole parse is built-in regular expressions evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions import lineproto as lp
from voltaic.sources.parsed import Parsed

POINT_COLUMNS = ["measurement", "tags", "fields", "text_fields", "ts_ns"]


def _unescape_all(arr: Column, escaped: Column) -> Column:
    """Unescape every element, but only on lines that contain a backslash."""
    return F.when(escaped, F.transform(arr, lambda x: lp.unescape(x))).otherwise(arr)


def _field_number(raw: Column) -> Column:
    """Numeric value of a validated field token, NULL for strings and booleans.

    The line already matched the grammar, so a token that is neither quoted
    nor a boolean word is a number, possibly with an ``i`` or ``u`` suffix.
    """
    is_text = raw.startswith('"') | raw.isin("t", "T", "true", "True", "TRUE", "f", "F", "false", "False", "FALSE")
    return F.when(~is_text, F.regexp_replace(raw, "[iu]$", "").try_cast("double"))


def _field_text(raw: Column) -> Column:
    """Text of a string or boolean field token, NULL for numbers."""
    return (
        F.when(raw.startswith('"'), lp.unquote_string(raw))
        .when(raw.isin("true", "True", "TRUE", "t", "T"), F.lit("true"))
        .when(raw.isin("false", "False", "FALSE", "f", "F"), F.lit("false"))
    )


def measurement_prefilter(line: Column, measurements: Iterable[str]) -> Column:
    """Cheap test that a raw line can belong to one of ``measurements``.

    ``startswith`` is pushed down to the parquet scan, so lines of other
    measurements are skipped before any regular expression runs.
    """
    cond = None
    for name in measurements:
        esc = lp.escape_measurement_text(name)
        c = line.startswith(esc + ",") | line.startswith(esc + " ")
        cond = c if cond is None else cond | c
    return cond


def parse_lines(lines: DataFrame, line_col: str = "line", id_col: str = "offset",
                keep: Iterable[str] = ("offset", "agent", "received_at"),
                measurements: Iterable[str] | None = None) -> Parsed:
    """Parse a DataFrame of raw lines.

    ``keep`` columns are carried onto the points; ``measurements`` (optional)
    restricts the parse to lines of those measurements.
    """
    keep = [c for c in keep if c in lines.columns]
    line = F.col(line_col)
    src = lines
    if measurements is not None:
        src = src.filter(measurement_prefilter(line, measurements))
    src = src.filter(~(line.isNull() | (F.trim(line) == "") | line.startswith("#")))

    strict = line.rlike(lp.LINE)
    head = F.regexp_extract(line, lp.SPLIT, 1)
    field_set = F.regexp_extract(line, lp.SPLIT, 2)
    raw_measurement = F.regexp_extract(head, lp.HEAD_MEASUREMENT, 1)
    tag_set = F.substring(head, F.length(raw_measurement) + 1, F.length(head))
    staged = src.select(
        *keep,
        line.alias("_line"),
        strict.alias("_ok"),
        line.contains("\\").alias("_esc"),
        raw_measurement.alias("_m"),
        tag_set.alias("_tags"),
        field_set.alias("_fields"),
        F.regexp_extract(line, lp.SPLIT, 3).try_cast("bigint").alias("ts_ns"),
    )
    staged = staged.select(
        *keep, "_line", "_ok", "_esc", "_fields", "ts_ns",
        F.when(F.col("_esc"), lp.unescape(F.col("_m"))).otherwise(F.col("_m")).alias("measurement"),
        F.when(F.col("_ok"), F.regexp_extract_all("_tags", F.lit(lp.TAG_PAIR), 1)).alias("_tk"),
        F.when(F.col("_ok"), F.regexp_extract_all("_tags", F.lit(lp.TAG_PAIR), 2)).alias("_tv"),
        F.when(F.col("_ok"), F.regexp_extract_all("_fields", F.lit(lp.FIELD_PAIR), 1)).alias("_fk"),
        F.when(F.col("_ok"), F.regexp_extract_all("_fields", F.lit(lp.FIELD_PAIR), 2)).alias("_fv"),
    )
    esc = F.col("_esc")
    staged = staged.select(
        *keep, "_line", "_ok", "_fields", "ts_ns", "measurement", "_fv",
        _unescape_all(F.col("_tk"), esc).alias("_tku"),
        _unescape_all(F.col("_tv"), esc).alias("_tvu"),
        _unescape_all(F.col("_fk"), esc).alias("_fku"),
    )
    tk, fk = F.col("_tku"), F.col("_fku")
    unique_tags = F.size(F.array_distinct(tk)) == F.size(tk)
    unique_fields = F.size(F.array_distinct(fk)) == F.size(fk)
    good = F.col("_ok") & F.col("ts_ns").isNotNull() & unique_tags & unique_fields

    pairs = F.arrays_zip(fk.alias("k"), F.col("_fv").alias("v"))
    numeric = F.filter(F.transform(pairs, lambda p: F.struct(p["k"].alias("k"), _field_number(p["v"]).alias("v"))),
                       lambda p: p["v"].isNotNull())
    has_text = F.col("_fields").contains('"') | F.col("_fields").rlike("=[tTfF]")
    textual = F.when(has_text, F.filter(
        F.transform(pairs, lambda p: F.struct(p["k"].alias("k"), _field_text(p["v"]).alias("v"))),
        lambda p: p["v"].isNotNull())).otherwise(F.array().cast("array<struct<k:string,v:string>>"))

    # Valid rows become one point each through a generator: there is no
    # filter for the optimizer to push below the projections (which would
    # evaluate the regular expressions twice), and the maps are only built
    # for valid rows, so a repeated key never reaches map construction.
    point = F.struct(
        *[F.col(c).alias(c) for c in keep],
        F.col("measurement").alias("measurement"),
        F.map_from_arrays(tk, F.col("_tvu")).alias("tags"),
        F.map_from_entries(numeric).alias("fields"),
        F.map_from_entries(textual).alias("text_fields"),
        F.col("ts_ns").alias("ts_ns"),
    )
    points = staged.select(F.inline(F.when(good, F.array(point))))

    reason = (
        F.when(F.col("_line").rlike("  |,,|^ | $|, | ,"), F.lit("doubled separator"))
        .when(~F.col("_line").rlike(r"^\S+ \S.* \S+$"), F.lit("missing part"))
        .when(~F.col("_line").rlike(f" {lp.TIME}$"), F.lit("non-integer time"))
        .when(F.col("_ok") & F.col("ts_ns").isNull(), F.lit("non-integer time"))
        .when(F.col("_ok") & ~(unique_tags & unique_fields), F.lit("repeated key"))
        .when(F.col("_line").rlike(lp.LOOSE_LINE), F.lit("unquoted non-numeric value"))
        .otherwise(F.lit("malformed"))
    )
    rejects = staged.filter(~good).select(
        F.col(id_col) if id_col in keep else F.lit(None).cast("bigint").alias(id_col),
        reason.alias("reason"),
        F.col("_line").alias("line"),
    )
    return Parsed(points, rejects)
