"""Typing raw text with built-in expressions.

All parsers are null-safe and never raise: text that does not fit the target
type becomes NULL, so a bad value is caught by a row rule instead of failing
the whole load.  They stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An instant must start with a calendar date; Spark would otherwise read a
# bare year as 1 January and a bare time of day as today.
_DATE_PREFIX = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ]|\s*$)"


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing spaces (U+0020) only; tabs stay."""
    return F.trim(col)


def parse_instant(col: Column) -> Column:
    """Read ISO text as a UTC instant.

    A ``Z`` or ``+hh:mm`` offset converts to UTC, text without a zone is UTC
    (the session zone), a date alone is midnight, and anything invalid -
    30 February, ``31/12/2024``, ``unknown`` - is NULL.
    """
    return F.when(col.rlike(_DATE_PREFIX), col.try_cast(T.TimestampType()))


def parse_int(col: Column) -> Column:
    """Read an optionally signed whole number; fractions, exponents and overflow give NULL."""
    return col.try_cast(T.IntegerType())


def parse_decimal(col: Column, precision: int, scale: int = 2) -> Column:
    """Read decimal text, rounding half-up to ``scale``; junk or overflow gives NULL."""
    return col.try_cast(T.DecimalType(precision, scale))


def utc_date(col: Column) -> Column:
    """Calendar day of an instant in the (UTC) session zone."""
    return col.cast(T.DateType())


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")
