"""Regular expressions and escaping rules of the line protocol.

A line is ``measurement[,tag=value...] field=value[,field=value...] time``.
A backslash escapes space, comma and equals sign in names and tag values;
field values are integers with a trailing ``i``, decimal numbers,
double-quoted strings or booleans (``t``, ``true``, ``f``, ``false``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement name: characters other than backslash, space and comma, or
# backslash escapes. Written as an "unrolled loop" (plain run, then escape
# plus plain run, repeated) so the JVM matcher neither recurses per
# character nor backtracks.
MEASUREMENT = r"(?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*"
# Tag keys, tag values and field keys additionally exclude '='.
TOKEN = r"(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*"
QUOTED = r'"[^"\\]*(?:\\.[^"\\]*)*"'
INTEGER = r"[-+]?[0-9]+i"
DECIMAL = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
BOOLEAN = r"(?:true|t|false|f)"
FIELD_VALUE = f"(?:{QUOTED}|{INTEGER}|{DECIMAL}|{BOOLEAN})"
TIME = r"-?[0-9]+"

TAG_SET = f"((?:,{TOKEN}={TOKEN})*)"
FIELD_SET = f"({TOKEN}={FIELD_VALUE}(?:,{TOKEN}={FIELD_VALUE})*)"
LINE = f"^({MEASUREMENT}){TAG_SET} {FIELD_SET} ({TIME})$"
# Same outline, but any unquoted value: a line that matches this and not
# LINE has a field value that is neither a number, a string nor a boolean.
LOOSE_LINE = f"^{MEASUREMENT}(?:,{TOKEN}={TOKEN})* {TOKEN}=(?:{QUOTED}|[^ ,\"]*)(?:,{TOKEN}=(?:{QUOTED}|[^ ,\"]*))* {TIME}$"

# Once a line is known to be valid, these cheap patterns cut it apart: the
# head (measurement and tags) ends at the first unescaped space, the time
# is the last word, and the measurement ends at the first unescaped comma.
SPLIT = r"^([^\\ ]*(?:\\.[^\\ ]*)*) (.*) (-?[0-9]+)$"
HEAD_MEASUREMENT = r"^([^\\,]*(?:\\.[^\\,]*)*)"

TAG_PAIR = f",({TOKEN})=({TOKEN})"
FIELD_PAIR = f"(?:^|,)({TOKEN})=({FIELD_VALUE})(?=,|$)"

UNESCAPE = r"\\([ ,=])"


def unescape(col: Column) -> Column:
    """Drop the backslash in front of an escaped space, comma or equals sign."""
    return F.regexp_replace(col, UNESCAPE, "$1")


def escape_measurement(col: Column) -> Column:
    return F.regexp_replace(col, r"([ ,])", r"\\$1")


def escape_token(col: Column) -> Column:
    return F.regexp_replace(col, r"([ ,=])", r"\\$1")


def escape_measurement_text(name: str) -> str:
    return name.replace(",", "\\,").replace(" ", "\\ ")


def quote_string(col: Column) -> Column:
    """A string field value as a quoted literal."""
    inner = F.regexp_replace(F.regexp_replace(col, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), inner, F.lit('"'))


def unquote_string(col: Column) -> Column:
    """The text of a quoted string field value, escapes resolved."""
    return F.regexp_replace(F.regexp_extract(col, r'^"(.*)"$', 1), r"\\(.)", "$1")
