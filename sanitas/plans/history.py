"""Licensee history: when a license changed name, moved, or changed risk level.

Each inspection record carries the licensee's name and address at that time (after the
edit rules) and the risk level assigned. Ordered by inspection date and id within a
license, a record opens a new period of the license's history when any of the three
differs from the previous record of the same license (ignoring case and spacing); the first record of a license
always opens one. Records repeated with the same values are counted once.

The previous record is found with a range-partitioned ordered scan (see
``sanitas.operators.ordered.previous_row``), so a license with a large share of all
records is split over several ranges instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.parse import blank_to_null, license_number, us_or_iso_date
from sanitas.operators.edits import apply_edit_rules
from sanitas.operators.ordered import previous_row, rows_before
from sanitas.sources.tables import LICENSEE_COLUMNS

# The attributes whose changes mark a new period, in the order they are reported.
TRACKED = ["dba_name", "address", "risk"]

ORDER = ["license_no", "inspection_date", "inspection_id"] + TRACKED

HISTORY_COLUMNS = ["license_no", "inspection_id", "inspection_date", "dba_name", "address", "risk",
                   "change", "period_no"]


def comparison_key(col):
    """The form in which two values count as the same: case and runs of whitespace are
    ignored, so a re-typed name or a trailing space does not open a period."""
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def history_records(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct (license, date, inspection, name, address, risk) of the raw
    export, with the edit rules applied to the licensee columns in the same row."""
    edited = apply_edit_rules(raw.select(*LICENSEE_COLUMNS, "risk", "inspection_date"), rules)
    return (edited.select(
        license_number(F.col("license_no")).alias("license_no"),
        us_or_iso_date(F.col("inspection_date")).alias("inspection_date"),
        F.col("inspection_id").cast("bigint").alias("inspection_id"),
        "dba_name", "address",
        blank_to_null(F.col("risk")).alias("risk"))
        .where(F.col("license_no").isNotNull())
        .distinct())


def licensee_history(records: DataFrame, n_parts: int | None = None) -> DataFrame:
    """The records that open a period, with ``change`` naming what changed (``first`` on
    a license's first record, else a comma-separated list of the tracked attributes) and
    ``period_no`` counting the periods of the license from 1."""
    keyed = records.select("*", *[comparison_key(F.col(c)).alias(f"_key_{c}") for c in TRACKED])
    keys = [f"_key_{c}" for c in TRACKED]
    with_prev = previous_row(keyed, ORDER, ["license_no"] + keys, n_parts=n_parts)
    same_license = F.col("prev_license_no").eqNullSafe(F.col("license_no"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"prev_{k}").eqNullSafe(F.col(k)), F.lit(c)) for c, k in zip(TRACKED, keys)]))
    marked = with_prev.withColumn(
        "change", F.when(~same_license, F.lit("first"))
        .when(F.size(changed) > 0, F.array_join(changed, ",")))
    opens = marked.where(F.col("change").isNotNull()).select(
        "license_no", "inspection_id", "inspection_date", *TRACKED, "change")
    return _number_periods(opens).select(*HISTORY_COLUMNS)


def _number_periods(opens: DataFrame) -> DataFrame:
    """Number each license's opening records from 1: their position in the whole order
    minus the position of the license's first one (a map-side-combined minimum per
    license)."""
    starts = rows_before(opens, ORDER, name="_before")
    license_start = starts.groupBy("license_no").agg(F.min("_before").alias("_license_start"))
    return (starts.join(license_start, "license_no")
            .withColumn("period_no", (F.col("_before") - F.col("_license_start") + 1).cast("bigint")))
