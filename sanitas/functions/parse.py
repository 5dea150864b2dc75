"""Parsing expressions for identifiers, dates and point text. All are built-in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed run of ASCII digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Month/day/year with one- or two-digit month and day, or ISO year-month-day.
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The shape check used when profiling dates: month 1-12 and day 1-31, so 02/31/2010 passes.
US_DATE_SHAPE = r"^(0?[1-9]|1[012])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}\z"


def to_long(col: Column) -> Column:
    """Digits (optionally signed) to a bigint; any other text, or an overflow, to null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def license_number(col: Column) -> Column:
    """License text to a number: the unknown-license sentinel ``0`` and non-numbers become null."""
    return F.when(col == F.lit("0"), F.lit(None).cast("bigint")).otherwise(to_long(col))


def blank_to_null(col: Column) -> Column:
    """The empty string becomes null; every other value is kept."""
    return F.nullif(col, F.lit(""))


def us_or_iso_date(col: Column) -> Column:
    """``M/D/YYYY`` (month first) or ``YYYY-MM-DD`` text to a date; impossible dates give null."""
    return (F.when(col.rlike(US_DATE_TEXT), F.try_to_date(col, "M/d/yyyy"))
             .when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd")))


def parse_point(col: Column) -> tuple[Column, Column]:
    """``(lat, lon)`` text to two doubles; text that is not two numbers gives nulls."""
    inner = F.translate(col, "()", "")
    parts = F.split(inner, ",")
    ok = F.size(parts) == 2
    first = F.when(ok, F.trim(F.get(parts, 0)).try_cast("double"))
    second = F.when(ok, F.trim(F.get(parts, 1)).try_cast("double"))
    return first, second
