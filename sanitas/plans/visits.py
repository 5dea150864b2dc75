"""What followed an inspection: the next pass after a failure, violations cited again, and
licenses that have not passed since they failed.

All jobs first reduce the rows to one per license and day. A license has at most as many
of those as the calendar has days, so the windows over a license's days stay small even
when one license holds a large share of all inspections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.plans import staging, updates
from sanitas.session import cut_lineage
from sanitas.sources.ranged import RangedTables
from sanitas.sources.tables import INSPECTION_COLUMNS

PASSING = ["Pass", "Pass w/ Conditions"]
FAILING = "Fail"


def failure_follow_up(inspections: DataFrame) -> DataFrame:
    """For each failed inspection, the license's first pass on a later day, the days until
    then, and its failures on the days in between (all later ones if no pass followed).
    Repeated rows count once; rows without license or date take no part."""
    rows = inspections.where("license_no IS NOT NULL AND inspection_date IS NOT NULL").distinct()
    passed = F.col("results").isin(PASSING)
    days = rows.groupBy("license_no", "inspection_date").agg(
        F.count(F.when(F.col("results") == FAILING, 1)).alias("n_failed"),
        F.max(passed).alias("passed"), F.min(F.when(passed, F.col("inspection_id"))).alias("passed_id"))
    later_days = (Window.partitionBy("license_no").orderBy(F.desc("inspection_date"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("n_later", F.coalesce(F.sum("n_failed").over(later_days), F.lit(0)))
    this_pass = F.when(F.col("passed"), F.struct(
        "passed_id", F.col("inspection_date").alias("passed_on"), (F.col("n_later") + F.col("n_failed")).alias("n_since")))
    days = days.where("passed OR n_failed > 0").withColumn("next", F.last(this_pass, ignorenulls=True).over(later_days))
    follow_up = days.where("n_failed > 0").select(
        "license_no", "inspection_date", "next.passed_id", "next.passed_on",
        (F.col("n_later") - F.coalesce("next.n_since", F.lit(0))).alias("n_more_failures"))
    return (rows.where(F.col("results") == FAILING).join(follow_up, ["license_no", "inspection_date"])
            .select("inspection_id", "license_no", F.col("inspection_date").alias("failed_on"), "passed_id", "passed_on",
                    F.date_diff("passed_on", "inspection_date").alias("days_to_pass"), "n_more_failures"))


def repeat_citations(inspections: DataFrame, entries: DataFrame) -> DataFrame:
    """Runs of two or more consecutive visits at which a license was cited for the same
    code. All inspections of a license on one day are one visit; those with another result
    than a pass or a failure are none, as nothing was inspected."""
    rows = inspections.where(F.col("results").isin(*PASSING, FAILING)).where(
        "license_no IS NOT NULL AND inspection_date IS NOT NULL").select(
        "inspection_id", "license_no", "inspection_date").distinct()
    visits = rows.select("license_no", "inspection_date").distinct().withColumn(
        "visit_no", F.row_number().over(Window.partitionBy("license_no").orderBy("inspection_date")))
    cited = (entries.select("inspection_id", "violation_id").distinct().join(rows, "inspection_id")
             .select("license_no", "inspection_date", "violation_id").distinct()
             .join(visits, ["license_no", "inspection_date"]))
    # Within a run, the visit number and the position among the citing visits grow alike.
    position = F.row_number().over(Window.partitionBy("license_no", "violation_id").orderBy("visit_no"))
    return (cited.withColumn("run", F.col("visit_no") - position)
            .groupBy("license_no", "violation_id", "run")
            .agg(F.min("inspection_date").alias("first_date"), F.max("inspection_date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_visits"))
            .where("n_visits >= 2").drop("run"))


# Open failures, kept up to date with the change feed. What is stored: the visits of each
# inspection, how many of them a license has per day, the list made of these days, and a mark
# of the last event applied to each inspection.
OPEN_FAILURE_KEYS = {"visits": "inspection_id", "marks": "inspection_id", "days": "license_no", "open_failures": "license_no"}


def _visits(records: DataFrame) -> DataFrame:
    """The raw records at which a license passed or failed, typed."""
    rows = staging.clean_inspections(records.select(*INSPECTION_COLUMNS))
    return rows.where("license_no IS NOT NULL AND inspection_date IS NOT NULL").where(F.col("results").isin(*PASSING, FAILING)).select(
        "inspection_id", "license_no", "inspection_date", (F.col("results") == FAILING).cast("bigint").alias("n_failed"), F.lit(1).cast("bigint").alias("n_rows"))


def _per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("license_no", "inspection_date").agg(F.sum("n_failed").alias("n_failed"), F.sum("n_rows").alias("n_rows"))


def open_failures(days: DataFrame) -> DataFrame:
    """Licenses whose latest day with a visit has a failure, with the series of failed days
    that it ends. A license has at most as many days as the calendar."""
    last_passed = F.max(F.when(F.col("n_failed") == 0, F.col("inspection_date"))).over(Window.partitionBy("license_no"))
    return (days.withColumn("last_passed", last_passed).where("last_passed IS NULL OR inspection_date > last_passed")
            .groupBy("license_no").agg(F.min("inspection_date").alias("failing_since"), F.max("inspection_date").alias("last_failed"),
                                       F.count(F.lit(1)).alias("n_visits")))


def first_open_failures(base: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """What to store before any of ``events`` is applied to the records of ``base``."""
    visits = cut_lineage(_visits(base), "visits")
    days = cut_lineage(_per_day(visits), "visit_days")
    return {"visits": visits, "marks": events.select(*updates.MARK_COLUMNS).limit(0), "days": days, "open_failures": open_failures(days)}


def open_failure_changes(store: RangedTables, newer: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """The changes that ``newer`` events make to the stored tables. The visits that an
    inspection had are taken off their days and its new ones added, also where the license or
    the date is another; only the licenses of these days are worked out again."""
    inspections = store.keys_of("marks", newer)
    visits = cut_lineage(_visits(newer.where("change_type = 'upsert'")), "visits")
    withdrawn = store.rows("visits", inspections).withColumns({"n_failed": -F.col("n_failed"), "n_rows": -F.col("n_rows")})
    moved = cut_lineage(_per_day(visits.unionByName(withdrawn)), "visit_days")
    licenses = store.keys_of("days", moved)
    days = cut_lineage(_per_day(store.rows("days", licenses).unionByName(moved)).where("n_rows > 0"), "visit_days")
    return {"visits": (visits, inspections), "marks": (newer.select(*updates.MARK_COLUMNS), inspections),
            "days": (days, licenses), "open_failures": (cut_lineage(open_failures(days), "open_failures"), licenses)}
