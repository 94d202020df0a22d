"""Built-in column expressions for parsing and rendering text.

All of these stay inside the JVM (no Python UDF), so they run in whole-stage
generated code next to the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign, then ASCII digits and nothing else.
# \A and \z anchor the whole string; "$" would also accept a trailing line
# break, and [0-9] excludes full-width and other non-ASCII digits.
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number: digits with at most one point before, among or after them.
STRICT_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields_of(line: Column | str, sep: str = ",") -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.split(_col(line), pattern, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th element of a split, NULL when it is missing."""
    return F.get(fields, position - 1)


def is_strict_long(text: Column | str) -> Column:
    """True when ``text`` is a signed decimal integer that fits 64 bits."""
    t = _col(text)
    return (
        t.isNotNull()
        & t.rlike(STRICT_INTEGER_PATTERN)
        & t.try_cast("bigint").isNotNull()
    )


def strict_long(text: Column | str) -> Column:
    """Parse a strict signed 64-bit integer; NULL for anything else.

    Leading zeros are accepted ('01' is 1); spaces, tabs, carriage returns,
    non-ASCII digits and values beyond 64 bits give NULL.  A plain cast would
    trim whitespace, so the pattern is checked first.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), t.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """Like :func:`strict_long`, for integers that fit 32 bits."""
    t = _col(text)
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), t.try_cast("int"))


def strict_double(text: Column | str) -> Column:
    """Parse a decimal number, with or without exponent; NULL for anything else.

    NaN, infinities, type suffixes, spaces and numbers beyond the range of a
    double are not numbers here.
    """
    t = _col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(STRICT_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def format_tuple(*cols: Column | str) -> Column:
    """Tuple text such as ``(2,15)``."""
    parts = [_col(c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def format_rank_line(vertex_id: Column | str, rank: Column | str) -> Column:
    """An id right-aligned in 12 characters, a tab, a rank with six decimals."""
    return F.format_string("%12d\t%.6f", _col(vertex_id), _col(rank))


def join_names(left: Column | str, right: Column | str, sep: str = " ") -> Column:
    """Two names joined by ``sep``; NULL when either is NULL, nothing trimmed."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def utc_date(time: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def wall_clock_micros(time: Column | str) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, whatever the session's zone."""
    since = _col(time) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
