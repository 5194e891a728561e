"""Time arithmetic on epoch nanoseconds.

Epoch nanoseconds exceed 2**53, so every step that must stay exact is done
in 64-bit integers (``pmod`` instead of floating division); conversion to
seconds happens only on differences, which are small enough to be exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
NS_PER_HOUR = 3_600 * NS_PER_S
NS_PER_DAY = 86_400 * NS_PER_S


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_to_ns(col) -> Column:
    """TIMESTAMP to epoch ns (microsecond precision)."""
    return F.unix_micros(_c(col)) * F.lit(NS_PER_US)


def ns_to_ts(col) -> Column:
    """Epoch ns to TIMESTAMP, truncating below the microsecond."""
    return F.timestamp_micros(floor_div(col, NS_PER_US))


def floor_to(col, unit_ns: int) -> Column:
    """Largest multiple of ``unit_ns`` not above the value (exact)."""
    c = _c(col)
    return c - F.pmod(c, F.lit(unit_ns))


def floor_div(col, unit_ns: int) -> Column:
    """Integer floor division by a positive constant, kept as BIGINT."""
    return F.call_function("div", floor_to(col, unit_ns), F.lit(unit_ns))


def round_half_up(col, unit_ns: int) -> Column:
    """Nearest multiple of ``unit_ns``; exact halves go up."""
    shifted = _c(col) + F.lit(unit_ns // 2)
    return shifted - F.pmod(shifted, F.lit(unit_ns))


def utc_date(col) -> Column:
    """UTC calendar date of an epoch-ns value, independent of the session zone."""
    return F.date_from_unix_date(floor_div(col, NS_PER_DAY).cast("int"))


def utc_hour(col) -> Column:
    """Start of the UTC hour containing an epoch-ns value, as TIMESTAMP."""
    return F.timestamp_seconds(floor_div(floor_to(col, NS_PER_HOUR), NS_PER_S))


def seconds_between(later, earlier) -> Column:
    """Fractional seconds between two epoch-ns values."""
    return (_c(later) - _c(earlier)) / F.lit(float(NS_PER_S))


def whole_seconds_between(later, earlier) -> Column:
    """Difference of the two times each floored to whole seconds, in seconds."""
    return (floor_to(later, NS_PER_S) - floor_to(earlier, NS_PER_S)) / F.lit(float(NS_PER_S))


def wall_ms_to_utc_ns(ms, zone) -> Column:
    """Epoch ms that encode wall-clock time in ``zone`` to true UTC ns.

    A NULL or ``UTC`` zone leaves the value unchanged. A wall time that
    occurs twice takes the earlier instant, and one inside a spring-forward
    gap moves forward by the gap, as ``to_utc_timestamp`` resolves them.
    """
    m, z = _c(ms), _c(zone)
    shifted = F.unix_micros(F.to_utc_timestamp(F.timestamp_millis(m), z)) * F.lit(NS_PER_US)
    return F.when(z.isNull() | (z == F.lit("UTC")), m * F.lit(NS_PER_MS)).otherwise(shifted)


def offset_rule_utc_ns(ms, zone) -> Column:
    """The earlier crawler's correction: subtract the zone's offset at the
    instant obtained by reading the wall value as if it were UTC."""
    m, z = _c(ms), _c(zone)
    as_utc = F.timestamp_millis(m)
    offset_s = F.unix_seconds(F.from_utc_timestamp(as_utc, z)) - F.unix_seconds(as_utc)
    return F.when(z.isNull() | (z == F.lit("UTC")), m * F.lit(NS_PER_MS)) \
        .otherwise(m * F.lit(NS_PER_MS) - offset_s * F.lit(NS_PER_S))
