"""Metric-scrape reader (stored text exposition pages to samples).

A page holds ``# HELP``/``# TYPE`` comments and sample lines
``name{label="value",...} value [timestamp_ms]``. Every non-empty line
that does not start with ``#`` is a sample line and is numbered from 1
within its page; lines that do not parse go to the rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.timeconv import NS_PER_MS, ts_to_ns
from voltaic.operators.enrich import join_dimension
from voltaic.sources.parsed import Parsed

NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
# Label values are written as "unrolled loops" so the JVM matcher does not
# recurse once per character on long values.
LABEL = r'[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"'
VALUE = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf"
SAMPLE = rf"^({NAME})(?:\{{((?:{LABEL}(?:,{LABEL})*,?)?)\}})?[ \t]+({VALUE})(?:[ \t]+(-?[0-9]+))?[ \t]*$"
LABEL_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)="([^"\\]*(?:\\.[^"\\]*)*)"'
TYPE_LINE = r"(?m)^#[ \t]+TYPE[ \t]+(\S+)[ \t]+(\S+)"
# Stand-in for an escaped backslash while the other escapes are resolved.
_HOLD = "\u0000"


def unescape_label(col):
    """Resolve ``\\\\``, ``\\"`` and ``\\n`` in a label value."""
    held = F.regexp_replace(col, r"\\\\", _HOLD)
    resolved = F.regexp_replace(F.regexp_replace(held, r'\\"', '"'), r"\\n", "\n")
    return F.regexp_replace(resolved, _HOLD, "\\\\")


def _number(text):
    return (F.when(text == "NaN", F.lit(float("nan")))
             .when(text.isin("Inf", "+Inf"), F.lit(float("inf")))
             .when(text == "-Inf", F.lit(float("-inf")))
             .otherwise(text.try_cast("double")))


def sample_lines(scrapes: DataFrame) -> DataFrame:
    """``scrape_id, agent, scraped_at, sample_no, text, field_types`` per sample line."""
    lines = F.split(F.replace(F.col("body"), F.lit("\r\n"), F.lit("\n")), "\n")
    samples = F.filter("_lines", lambda x: (x != "") & ~x.startswith("#"))
    comments = F.array_join(F.filter("_lines", lambda x: x.contains("TYPE")), "\n")
    types = F.arrays_zip(F.regexp_extract_all("_comments", F.lit(TYPE_LINE), 1).alias("n"),
                         F.regexp_extract_all("_comments", F.lit(TYPE_LINE), 2).alias("t"))
    # The types are read below the generator: next to it, they would be read
    # from the whole page again for every line. The outer generator keeps Spark
    # from cutting each page into lines once more, only to skip empty pages.
    page = ["scrape_id", "agent", "scraped_at"]
    pages = (scrapes.select(*page, lines.alias("_lines")).select(*page, samples.alias("_samples"), comments.alias("_comments"))
             .select(*page, types.alias("_types"), "_samples"))
    return pages.select(*page, "_types", F.posexplode_outer("_samples").alias("_pos", "text")) \
                .filter(F.col("text").isNotNull()).withColumn("sample_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def parse_scrapes(scrapes: DataFrame, agents: DataFrame | None = None,
                  names: list[str] | None = None, keep: Sequence[str] = ()) -> Parsed:
    """Samples of stored scrape pages, with agent identity and field type.

    ``names`` (optional) keeps only samples of those metric names; the
    rejects always cover every unparseable sample line. ``keep`` names page
    columns to carry onto the samples.
    """
    lines = sample_lines(scrapes)
    text = F.col("text")
    good = lines
    if names is not None:
        # Cheap prefix test first, so only lines of wanted names meet the grammar.
        prefix = None
        for n in names:
            c = text.startswith(n + "{") | text.startswith(n + " ") | text.startswith(n + "\t")
            prefix = c if prefix is None else prefix | c
        good = good.filter(prefix)
    # One validation pass; afterwards the line is cut with cheap operations:
    # the name is the leading word, labels sit between the first '{' and the
    # last '}', and value and optional timestamp are the words after them.
    good = good.select("*", text.rlike(SAMPLE).alias("_ok"))
    name = F.regexp_extract(text, "^" + NAME, 0)
    has_labels = F.substring(text, F.length(name) + 1, 1) == "{"
    # Only labels have quotes, so pairs are found without cutting out the braces.
    after_name = F.substring(text, F.length(name) + 1, F.length(text))
    tail = F.when(has_labels, F.substring_index(text, "}", -1)) \
        .otherwise(after_name)
    words = F.split(F.trim(tail), r"[ \t]+")
    staged = good.select(
        "scrape_id", "sample_no", "agent", "scraped_at", "_types", "text", "_ok",
        name.alias("measurement"),
        F.regexp_extract_all(after_name, F.lit(LABEL_PAIR), 1).alias("_keys"),
        F.regexp_extract_all(after_name, F.lit(LABEL_PAIR), 2).alias("_vals"),
        F.get(words, 0).alias("_value"),
        F.get(words, 1).alias("_ts"),
    )
    keys = F.col("_keys")
    vals = F.when(F.col("_vals").isNotNull() & F.exists("_vals", lambda v: v.contains("\\")),
                  F.transform("_vals", unescape_label)).otherwise(F.col("_vals"))
    distinct_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    type_of = F.get(F.filter(F.col("_types"), lambda x: x["n"] == F.col("measurement")), 0)["t"]
    field = F.coalesce(F.nullif(F.regexp_extract(type_of, "^(counter|gauge)$", 1), F.lit("")), F.lit("value"))
    ts_ms = F.col("_ts")
    stamped = F.try_multiply(ts_ms.try_cast("bigint"), F.lit(NS_PER_MS))
    time_ok = ts_ms.isNull() | stamped.isNotNull()
    point = F.struct(
        *keep, F.col("scrape_id").alias("scrape_id"), F.col("sample_no").alias("sample_no"), F.col("agent").alias("agent"),
        F.col("measurement").alias("measurement"),
        F.map_from_arrays(keys, vals).alias("tags"),
        field.alias("field"),
        _number(F.col("_value")).alias("value"),
        F.when(ts_ms.isNotNull(), stamped)
         .otherwise(ts_to_ns("scraped_at")).alias("ts_ns"),
    )
    # A generator instead of a filter keeps the optimizer from evaluating the
    # extraction twice; maps are only built for valid, duplicate-free lines.
    rows = staged.select(F.inline(F.when(F.col("_ok") & distinct_keys & time_ok, F.array(point))))
    if agents is not None:
        dim = agents.select(F.col("agent").alias("_agent"), F.col("server_id"))
        rows = join_dimension(rows, dim, F.col("agent") == F.col("_agent"), "left").drop("_agent")
    else:
        rows = rows.withColumn("server_id", F.lit(None).cast("string"))
    rows = rows.select("scrape_id", "sample_no", "agent", "server_id", "measurement", "tags", "field", "value", "ts_ns", *keep)
    reason = F.when(~F.col("_ok"), F.lit("not a sample line")).when(~distinct_keys, F.lit("repeated label")).otherwise(F.lit("time out of range"))
    rejects = staged.filter(~F.col("_ok") | ~distinct_keys | ~time_ok).select("scrape_id", "sample_no", reason.alias("reason"),
                                                                   "text")
    return Parsed(rows, rejects)
