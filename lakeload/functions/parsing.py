"""Strict, never-raising parsers for the dirty text columns of landing data.

Every parser returns NULL for input it cannot read, so a single bad value
never fails a load under ANSI mode.  All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the strict parsers (whole-string regular expressions).
DAY_MONTH_YEAR = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Danish count: optional '-', then plain digits or 1-3 digits followed by
# '.'-separated groups of three.
DANISH_COUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)\z"
# Danish amount: a Danish count, ',' and exactly two decimals.
DANISH_AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str, pattern: str = "dd-MM-yyyy",
                shape: str = DAY_MONTH_YEAR) -> Column:
    """A real calendar date written exactly in ``pattern``, else NULL.

    ``shape`` rejects unpadded, padded-with-space and trailing-time forms that
    a lenient parser would accept; ``try_to_date`` rejects impossible dates
    such as 31-02-2024.
    """
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def strict_iso_date(c: Column | str) -> Column:
    """A real date written exactly as yyyy-MM-dd, else NULL."""
    return strict_date(c, "yyyy-MM-dd", YEAR_MONTH_DAY)


def danish_count(c: Column | str) -> Column:
    """A Danish integer such as ``-1.234`` as bigint, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DANISH_COUNT),
                  F.regexp_replace(c, r"\.", "").try_cast("bigint"))


def danish_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A Danish money amount such as ``-1.234,50`` as a decimal, else NULL."""
    c = _col(c)
    plain = F.regexp_replace(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(c.rlike(DANISH_AMOUNT),
                  plain.try_cast(f"decimal({precision},{scale})"))


def number(c: Column | str) -> Column:
    """A decimal number string as double, NULL when missing or unreadable."""
    return _col(c).try_cast("double")


def utc_instant(c: Column | str) -> Column:
    """An ISO-8601 date-time string read as a UTC instant.

    Strings without an offset are taken as UTC, whatever the session zone.
    """
    c = _col(c)
    with_zone = F.when(c.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), c).otherwise(
        F.concat(c, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def wall_time(c: Column | str) -> Column:
    """An ISO-8601 date-time string read as a local wall time (no zone)."""
    return _col(c).try_cast("timestamp_ntz")
