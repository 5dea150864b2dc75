"""Row predicates and filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def all_nonempty(cols: list[str]) -> Column:
    """Every listed value is non-null and has at least one character (a lone space counts)."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.length(F.col(c)) > 0, F.lit(False)) for c in cols])


def filter_any_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows missing at least one of ``cols``."""
    return df.where(any_null(cols))


def filter_repairable(df: DataFrame, missing: list[str], present: list[str]) -> DataFrame:
    """Rows missing any of ``missing`` that have all of ``present``."""
    return df.where(any_null(missing) & all_present(present))


def facet_regex(col: Column, pattern: str) -> Column:
    """Case-insensitive regular-expression facet."""
    return col.rlike("(?i)" + pattern)


def facet_list(col: Column, values: list, blank: bool = False) -> Column:
    """Rows whose value is one of ``values``, or blank (null or empty) when ``blank`` is set."""
    cond = col.isin(values) if values else F.lit(False)
    if blank:
        cond = cond | col.isNull() | (col == F.lit(""))
    return F.coalesce(cond, F.lit(False))


def frequency_band(df: DataFrame, col: str, lo: int, hi: int, count_name: str = "n_rows") -> DataFrame:
    """Distinct values of ``col`` (null as one value) occurring n times with lo <= n < hi."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) >= lo) & (F.col(count_name) < hi))


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float]) -> Column:
    """Inclusive latitude/longitude box ``(lat_lo, lat_hi, lon_lo, lon_hi)``."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)


def in_month(date_col: Column, month: str) -> Column:
    """Dates within calendar month ``YYYY-MM``, written as a half-open range so that it can be
    pushed to the scan."""
    start = F.to_date(F.lit(month + "-01"))
    return (date_col >= start) & (date_col < F.add_months(start, 1))
