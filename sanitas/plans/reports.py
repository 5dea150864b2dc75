"""Area reports over the normalized tables.

Inspections join licensees on license_no and licensees join locations on the four
address parts; the area is an inclusive latitude/longitude box on the location's
coordinates. Filters are applied to each table before the joins (the box to locations,
the month to inspections) so that only matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.filters import in_box, in_month
from sanitas.sources.tables import ADDRESS_KEY

# The area and month of the published reports.
REPORT_BOX = (41.9754, 42.0034, -87.8173, -87.7284)
REPORT_MONTH = "2010-08"


def _located_inspections(inspections: DataFrame, licensees: DataFrame, locations: DataFrame,
                         box: tuple[float, float, float, float]) -> DataFrame:
    locs = locations.where(in_box(F.col("latitude"), F.col("longitude"), box)).select(*ADDRESS_KEY)
    lic = licensees.select("license_no", "dba_name", *ADDRESS_KEY).join(locs, ADDRESS_KEY, "inner")
    return inspections.join(lic.select("license_no", "dba_name", "address"), "license_no", "inner")


def report_results(inspections: DataFrame, licensees: DataFrame, locations: DataFrame, citations: DataFrame,
                   box=REPORT_BOX, month: str = REPORT_MONTH) -> DataFrame:
    """Each inspection in the box and month with result, violation count, name, address
    and license, sorted by inspection_id."""
    insp = inspections.where(in_month(F.col("inspection_date"), month))
    rows = _located_inspections(insp, licensees, locations, box)
    counts = (citations.join(rows.select("inspection_id").distinct(), "inspection_id", "left_semi")
              .groupBy("inspection_id").agg(F.count(F.lit(1)).alias("violation_count")))
    return (rows.join(counts, "inspection_id", "left")
            .select("results", "inspection_id",
                    F.coalesce(F.col("violation_count"), F.lit(0)).cast("bigint").alias("violation_count"),
                    "dba_name", "address", "license_no")
            .orderBy("inspection_id"))


def report_violations(inspections: DataFrame, licensees: DataFrame, locations: DataFrame, citations: DataFrame,
                      violations: DataFrame, box=REPORT_BOX, month: str = REPORT_MONTH) -> DataFrame:
    """Each cited violation of inspections in the box and month, with code, title,
    inspection, name, address and license, sorted by inspection and code."""
    insp = inspections.where(in_month(F.col("inspection_date"), month))
    rows = _located_inspections(insp, licensees, locations, box).select(
        "inspection_id", "dba_name", "address", "license_no")
    cited = citations.select("inspection_id", "violation_id").join(rows, "inspection_id", "inner")
    return (cited.join(violations.select("violation_id", "violation_title"), "violation_id", "inner")
            .select("violation_id", "violation_title", "inspection_id", "dba_name", "address", "license_no")
            .orderBy("inspection_id", "violation_id"))


def results_by_month(inspections: DataFrame, licensees: DataFrame, locations: DataFrame, citations: DataFrame,
                     box=REPORT_BOX) -> DataFrame:
    """Inspections in the box per calendar month and result, with how many were cited."""
    insp = inspections.where(F.col("inspection_date").isNotNull())
    rows = _located_inspections(insp, licensees, locations, box)
    cited = citations.select("inspection_id").distinct().withColumn("_cited", F.lit(1))
    return (rows.join(cited, "inspection_id", "left")
            .groupBy(F.date_format("inspection_date", "yyyy-MM").alias("month"), "results")
            .agg(F.count(F.lit(1)).alias("n_inspections"),
                 F.count("_cited").alias("n_with_violations")))


def violation_citations_by_month(inspections: DataFrame, licensees: DataFrame, locations: DataFrame,
                                 citations: DataFrame, box=REPORT_BOX) -> DataFrame:
    """Citations of inspections in the box per calendar month and violation code."""
    insp = inspections.where(F.col("inspection_date").isNotNull())
    rows = _located_inspections(insp, licensees, locations, box).select("inspection_id", "inspection_date")
    cited = citations.select("inspection_id", "violation_id").join(rows, "inspection_id", "inner")
    return cited.groupBy(F.date_format("inspection_date", "yyyy-MM").alias("month"), "violation_id").agg(
        F.count(F.lit(1)).alias("n_citations"), F.count_distinct("inspection_id").alias("n_inspections"))


def violation_counts(inspections: DataFrame, citations: DataFrame) -> DataFrame:
    """Citations per inspection, 0 when it has none."""
    ids = inspections.select("inspection_id").distinct()
    counts = citations.groupBy("inspection_id").agg(F.count(F.lit(1)).alias("violation_count"))
    return ids.join(counts, "inspection_id", "left").select(
        "inspection_id", F.coalesce(F.col("violation_count"), F.lit(0)).cast("bigint").alias("violation_count"))


def results_by_risk(inspections: DataFrame, licensees: DataFrame, locations: DataFrame, citations: DataFrame,
                    box=REPORT_BOX) -> DataFrame:
    """Inspections in the box per risk level and result over the whole time span, with how
    many were cited and the average number of citations."""
    rows = _located_inspections(inspections, licensees, locations, box)
    counts = citations.groupBy("inspection_id").agg(F.count(F.lit(1)).alias("_n"))
    return (rows.join(counts, "inspection_id", "left")
            .groupBy("risk", "results")
            .agg(F.count(F.lit(1)).alias("n_inspections"),
                 F.count("_n").alias("n_with_violations"),
                 F.avg(F.coalesce(F.col("_n"), F.lit(0))).alias("avg_violations")))


def map_changes(raw: DataFrame, inspections: DataFrame, licensees: DataFrame, locations: DataFrame) -> DataFrame:
    """Inspections that cleaning adds to, removes from or moves on the map. An inspection
    stands at its point of smallest latitude, then longitude."""
    lic = licensees.select("license_no", *ADDRESS_KEY).join(locations, ADDRESS_KEY).select("license_no", "latitude", "longitude")
    located = inspections.select("inspection_id", "license_no").join(lic, "license_no")
    point, nowhere = F.struct("latitude", "longitude"), F.lit(None).cast("struct<latitude:double,longitude:double>")
    both = (raw.select("inspection_id", "latitude", "longitude").withColumns({"raw": point, "clean": nowhere})
            .unionByName(located.select("inspection_id", "latitude", "longitude").withColumns({"raw": nowhere, "clean": point})))
    points = both.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("inspection_id").agg(
        F.min("raw").alias("raw"), F.min("clean").alias("clean"))
    return points.where("raw IS DISTINCT FROM clean").select(
        "inspection_id",
        F.when(F.col("raw").isNull(), "added").when(F.col("clean").isNull(), "removed").otherwise("moved").alias("change"),
        F.col("raw.latitude").alias("raw_latitude"), F.col("raw.longitude").alias("raw_longitude"),
        F.col("clean.latitude").alias("clean_latitude"), F.col("clean.longitude").alias("clean_longitude"))
