"""Named jobs. Each takes ``(spark, data_dir)``, reads the tables of that folder, runs one
piece of the inspection workflow and returns its result as a DataFrame.

Jobs that must also write something (staging tables, rejects, published versions,
reports) do so under a fresh run folder of the shared working root
(``sanitas.session.work_root``) before returning.
"""

from __future__ import annotations

import logging
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.parse import US_DATE_SHAPE, parse_point
from sanitas.functions.text import name_fingerprint
from sanitas.operators import dependencies
from sanitas.operators import profile as prof
from sanitas.operators.edits import apply_edit_rules
from sanitas.operators.filters import any_null, filter_any_null, filter_repairable, frequency_band
from sanitas.operators.integrity import dependency_conflicts, null_key_rows, orphans, orphans_of_all
from sanitas.operators.recipe import read_recipe, replay, reshape
from sanitas.operators.spelling import nearest_spelling
from sanitas.plans import (audit, businesses, delivery_profiles, end_to_end, history, lenient, refresh, repair, reports,
                           rule_table, staging, strict, updates, visits)
from sanitas.session import cut_lineage, fresh_dir, stable_dir
from sanitas.sources import csv as csv_io
from sanitas.sources.landing import land
from sanitas.sources.store import overwrite, publish
from sanitas.sources.tables import (ADDRESS_KEY, INSPECTION_COLUMNS, LICENSEE_ATTRIBUTES, LICENSEE_COLUMNS,
                                    RAW_COLUMNS, RAW_SCHEMA, read_raw, read_table)
from sanitas.streaming.feed import feed_and_state

log = logging.getLogger("sanitas")

# The frequency band of the gated name edits.
NAME_GATE = (100, 2200)


# Shared inputs ------------------------------------------------------------------------

class Inputs:
    """The tables of one data folder and the intermediate results derived from them,
    built at most once per job. Results read by several later steps (cleaned licensees,
    repaired licensees, unnested entries) are materialised in the checkpoint folder, so
    each is computed once and later plans start from it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir)

    @property
    def rules(self) -> DataFrame:
        return self.table("edit_rules")

    @property
    def points(self) -> DataFrame:
        return self.table("address_points")

    @property
    def responses(self) -> DataFrame:
        return self.table("geocoder_responses")

    @cached_property
    def clean_insp(self) -> DataFrame:
        return staging.clean_inspections(self.raw.select(*INSPECTION_COLUMNS))

    @cached_property
    def clean_lic(self) -> DataFrame:
        return cut_lineage(staging.clean_licensees(self.raw.select(*LICENSEE_COLUMNS), self.rules))

    @cached_property
    def repaired(self) -> DataFrame:
        return cut_lineage(repair.repair_locations(self.clean_lic, self.points))

    @cached_property
    def unnested(self) -> staging.Unnested:
        return staging.unnest_violations(self.raw.select("inspection_id", "violations"))

    @cached_property
    def entries(self) -> DataFrame:
        return cut_lineage(self.unnested.entries)

    @cached_property
    def strict_locations(self) -> strict.Checked:
        return strict.normalize_locations(self.repaired)

    @cached_property
    def strict_licensees(self) -> strict.Checked:
        return strict.normalize_licensees(self.repaired, self.strict_locations.table)

    @cached_property
    def strict(self) -> dict[str, strict.Checked]:
        return strict.build_strict(self.entries, self.repaired, self.clean_insp)

    @cached_property
    def lenient_licensees(self) -> DataFrame:
        """Prepared licensees whose address is a lenient location (no citations needed)."""
        return lenient.licensees_with_location(lenient.prepare_licensees(self.repaired),
                                               lenient.lenient_locations(self.repaired))

    @cached_property
    def pairs(self) -> DataFrame:
        return strict.normalize_violations(self.entries).table

    @cached_property
    def lenient_inputs(self) -> lenient.LenientInputs:
        return lenient.build_inputs(self.repaired, self.clean_insp, self.entries, self.pairs)

    @cached_property
    def lenient(self) -> lenient.Repaired:
        return lenient.repair_references(self.lenient_inputs)

    @cached_property
    def stored_lenient(self) -> lenient.Repaired:
        """The same for jobs that use all five tables: what they are made of is written first."""
        return lenient.repair_references(lenient.written(self.lenient_inputs))


def _validate_and_publish(spark, name: str, tables: dict[str, DataFrame],
                          problems: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Count the offenders of every constraint in one job; publish the tables only when
    all counts are zero, otherwise store the offending keys for review and publish
    nothing. Returns the tables as written (published or kept for review)."""
    root = fresh_dir(spark, name)
    counts_df = None
    for k, v in problems.items():
        part = v.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("constraint"), "n")
        counts_df = part if counts_df is None else counts_df.unionByName(part)
    counts = {r["constraint"]: r["n"] for r in counts_df.collect()} if counts_df is not None else {}
    if all(n == 0 for n in counts.values()):
        folder = publish(tables, root, {"job": name})
        return {k: spark.read.parquet(f"{folder}/{k}") for k in tables}
    for k, v in problems.items():
        if counts[k]:
            overwrite(v, f"{root}/problems/{k}")
    log.warning("%s: not published, constraint violations %s (keys under %s/problems)", name, counts, root)
    return tables


# Checks on the raw export -------------------------------------------------------------

def check_null_keys(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows whose address key has a missing part."""
    t = Inputs(spark, d)
    return null_key_rows(t.raw, ADDRESS_KEY).select("inspection_id", *ADDRESS_KEY)


def check_duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Inspection ids on several raw rows, with row and version counts."""
    t = Inputs(spark, d)
    return audit.duplicate_ids(t.raw)


def check_key_dependencies(spark: SparkSession, d: str) -> DataFrame:
    """Conflicting attribute variants per license of the cleaned licensee rows."""
    t = Inputs(spark, d)
    return dependency_conflicts(t.clean_lic, ["license_no"], LICENSEE_ATTRIBUTES)


def check_orphan_inspections(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned inspections whose license is not in the strict licensee table."""
    t = Inputs(spark, d)
    licensees = t.strict_licensees.table
    return orphans(t.clean_insp, licensees.select("license_no"), ["license_no"])


def check_orphan_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Distinct raw address keys without an exactly matching gazetteer point."""
    t = Inputs(spark, d)
    return audit.orphan_addresses(t.raw, t.points)


def check_orphans_both_parents(spark: SparkSession, d: str) -> DataFrame:
    """Entries with an unknown code and an inspection absent from the strict inspections."""
    t = Inputs(spark, d)
    built = t.strict
    entries = t.entries
    out = orphans_of_all(entries, [
        (built["violations"].table.select("violation_id"), ["violation_id"], ["violation_id"]),
        (built["inspections"].table.select("inspection_id"), ["inspection_id"], ["inspection_id"]),
    ])
    return out.select("inspection_id", "entry_no", "violation_id", "violation_comments")


def rows_missing_coordinates(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows lacking a latitude or longitude: forward geocoding candidates."""
    t = Inputs(spark, d)
    return filter_any_null(t.raw, ["latitude", "longitude"]).select(
        "inspection_id", *ADDRESS_KEY, "latitude", "longitude")


def repairable_rows(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows missing city or zip that have both coordinates: reverse geocoding candidates."""
    t = Inputs(spark, d)
    return filter_repairable(t.raw, ["city", "zip"], ["latitude", "longitude"]).select(
        "inspection_id", *ADDRESS_KEY, "latitude", "longitude")


def dba_frequency_band(spark: SparkSession, d: str) -> DataFrame:
    """Business names whose row count lies in the gating band of the name edits."""
    t = Inputs(spark, d)
    return frequency_band(t.raw, "dba_name", *NAME_GATE)


def date_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows whose date text is present but not a valid date."""
    t = Inputs(spark, d)
    return staging.date_rejects(t.raw)


def dedup_raw_inspections(spark: SparkSession, d: str) -> DataFrame:
    """Distinct raw rows with copy counts, flagging ids with conflicting contents."""
    t = Inputs(spark, d)
    return audit.dedup_rows(t.raw)


def edit_rule_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per edit rule: rows it changed and rows it matched but its frequency gate held
    back, over the whole licensee table; rules that never matched show zeros."""
    t = Inputs(spark, d)
    traced = apply_edit_rules(t.raw.select(*LICENSEE_COLUMNS), t.rules, trace="_trace")
    hits = traced.select(F.explode("_trace").alias("h")).groupBy(F.col("h.rule_id").alias("rule_id")).agg(
        F.count_if(F.col("h.applied")).alias("n_applied"), F.count_if(~F.col("h.applied")).alias("n_gated_out"))
    rules = t.rules.select("rule_id", "step_no", "column_name", "from_value", "to_value")
    return rules.join(hits, "rule_id", "left").select(
        "rule_id", "step_no", "column_name", "from_value", "to_value",
        F.coalesce(F.col("n_applied"), F.lit(0)).cast("bigint").alias("n_applied"),
        F.coalesce(F.col("n_gated_out"), F.lit(0)).cast("bigint").alias("n_gated_out"))


def rule_table_checks(spark: SparkSession, d: str) -> DataFrame:
    """Edit rules whose value never occurs or whose result a later step rewrites."""
    t = Inputs(spark, d)
    return rule_table.rule_table_checks(t.rules, t.raw)


def draft_spelling_rules(spark: SparkSession, d: str) -> DataFrame:
    """Misspelt cities and business names with their probable meaning; those without a rule
    are written as new rules."""
    t = Inputs(spark, d)
    drafts = cut_lineage(rule_table.draft_spelling_rules(t.raw, t.rules))
    overwrite(rule_table.as_rules(drafts, t.rules), f"{fresh_dir(spark, 'draft_spelling_rules')}/edit_rules")
    return drafts


def name_variant_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Spelling variants of business names grouped by a key-collision fingerprint."""
    t = Inputs(spark, d)
    names = (t.raw.where(F.col("dba_name").isNotNull())
             .groupBy("dba_name").agg(F.count(F.lit(1)).alias("_n")))
    keyed = names.withColumn("fingerprint", name_fingerprint(F.col("dba_name")))
    clusters = keyed.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("_n").alias("n_rows"),
        F.array_sort(F.collect_list("dba_name")).alias("variants"),
        F.min(F.struct((-F.col("_n")).alias("k"), F.col("dba_name").alias("name"))).alias("_top"))
    return clusters.where(F.col("n_variants") >= 2).select(
        "fingerprint", F.col("n_variants").cast("bigint"), F.col("n_rows").cast("bigint"), "variants",
        F.col("_top.name").alias("most_common"))


# Ingest and hand-off ------------------------------------------------------------------

def ingest_raw_inspections(spark: SparkSession, d: str) -> DataFrame:
    """Land the raw export under its declared schema; quarantine rows that do not fit."""
    root = stable_dir(spark, "ingest_raw_inspections", d)
    source = read_table(spark, d, "food_inspections")
    landed = land(source, RAW_SCHEMA, required=["inspection_id"])
    # A new version replaces the earlier run's tables atomically.
    folder = publish({"landed": landed.rows, "quarantine": landed.quarantine}, root)
    result = spark.read.parquet(f"{folder}/landed")
    n_landed, n_quarantined = result.count(), spark.read.parquet(f"{folder}/quarantine").count()
    log.info("ingest_raw_inspections: read %d, landed %d, quarantined %d",
             source.count(), n_landed, n_quarantined)
    return result


def export_csv_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Write the raw table as header CSV and read it back with the declared schema."""
    t = Inputs(spark, d)
    path = fresh_dir(spark, "export_csv") + "/food_inspections.csv"
    csv_io.write_csv(t.raw, path)
    return csv_io.read_csv_typed(spark, path, RAW_SCHEMA)


def infer_csv_types(spark: SparkSession, d: str) -> DataFrame:
    """Write the raw table as header CSV, read it back inferring types, and report the
    type guessed for each column."""
    t = Inputs(spark, d)
    path = fresh_dir(spark, "infer_csv") + "/food_inspections.csv"
    csv_io.write_csv(t.raw, path)
    inferred = csv_io.read_csv_inferred(spark, path)
    return spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(inferred.schema.fields)],
        "column_name string, position int, inferred_type string")


def split_inspection_tables(spark: SparkSession, d: str) -> DataFrame:
    """Split the export into three staging tables; returns the inspection table."""
    t = Inputs(spark, d)
    root = fresh_dir(spark, "split_inspection_tables")
    tables = staging.split_tables(t.raw)
    overwrite(tables.licensees, f"{root}/licensee_locations")
    overwrite(tables.packed_violations, f"{root}/packed_violations")
    return tables.inspections


# Cleaning ------------------------------------------------------------------------------

def clean_inspections(spark: SparkSession, d: str) -> DataFrame:
    """Typed inspection columns."""
    t = Inputs(spark, d)
    return t.clean_insp


def replay_cleaning_recipe(spark: SparkSession, d: str) -> DataFrame:
    """Clean the inspection staging table by the recorded recipe, write the result and
    return what each step did."""
    staged = staging.split_tables(Inputs(spark, d).raw).inspections
    cleaned, steps = replay(staged, read_recipe("clean_inspections"))
    overwrite(cleaned, f"{fresh_dir(spark, 'replay_cleaning_recipe')}/inspections")
    return steps


def replay_unnesting_recipe(spark: SparkSession, d: str) -> DataFrame:
    """Unpack the violation texts by the recorded recipe, write the entries and the rejects,
    and return what each step did."""
    rows, steps = reshape(Inputs(spark, d).raw.select("inspection_id", "violations"), read_recipe("unnest_violations"))
    unnested, root = staging.typed_entries(rows), fresh_dir(spark, "replay_unnesting_recipe")
    overwrite(unnested.entries, f"{root}/violations")
    overwrite(unnested.rejects, f"{root}/rejects")
    return steps


def clean_licensees(spark: SparkSession, d: str) -> DataFrame:
    """Licensee columns with the ordered, gated edit rules applied."""
    t = Inputs(spark, d)
    return t.clean_lic


def unnest_violations(spark: SparkSession, d: str) -> DataFrame:
    """One row per cited violation; the rejects are written beside the entries."""
    t = Inputs(spark, d)
    written = staging.write_unnested(t.raw.select("inspection_id", "violations"),
                                     fresh_dir(spark, "unnest_violations") + "/pieces")
    return written.entries


def violation_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Packed violation pieces whose id is not a number."""
    t = Inputs(spark, d)
    return t.unnested.rejects


# Location repair -------------------------------------------------------------------------

def geocoder_queries(spark: SparkSession, d: str) -> DataFrame:
    """Query texts for the distinct addresses of rows missing a coordinate."""
    t = Inputs(spark, d)
    return repair.geocoder_queries(t.raw)


def geocode_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer coordinates for every distinct address that can be geocoded."""
    t = Inputs(spark, d)
    return repair.geocode_addresses(t.raw, t.points)


def geocode_by_spelling(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer points for misspelt addresses, which the exact lookup misses."""
    t = Inputs(spark, d)
    missed = repair.geocode_addresses(t.raw, t.points).where("point_id IS NULL").select(*ADDRESS_KEY)
    return nearest_spelling(cut_lineage(missed), t.points)


def reverse_geocode_points(spark: SparkSession, d: str) -> DataFrame:
    """Nearest gazetteer point within 5 m of every distinct coordinate pair."""
    t = Inputs(spark, d)
    return repair.reverse_geocode_points(t.raw, t.points)


def geocode_from_responses(spark: SparkSession, d: str) -> DataFrame:
    """Coordinates per query text from stored forward geocoder answers."""
    t = Inputs(spark, d)
    return repair.geocode_from_responses(t.responses)


def reverse_geocode_from_responses(spark: SparkSession, d: str) -> DataFrame:
    """Address parts per query point from stored reverse geocoder answers."""
    t = Inputs(spark, d)
    return repair.reverse_geocode_from_responses(t.responses)


def _repair_and_report(spark, name, before, after):
    root = fresh_dir(spark, name)
    after = cut_lineage(after)
    overwrite(repair.before_after_counts(before, after), f"{root}/non_null_counts")
    return after


def repair_locations(spark: SparkSession, d: str) -> DataFrame:
    """Raw licensee rows with coordinates, city and zip filled from the gazetteer."""
    t = Inputs(spark, d)
    rows = t.raw.select(*LICENSEE_COLUMNS)
    return _repair_and_report(spark, "repair_locations", rows, repair.repair_locations(rows, t.points))


def repair_locations_from_responses(spark: SparkSession, d: str) -> DataFrame:
    """Raw licensee rows repaired from stored geocoder answers."""
    t = Inputs(spark, d)
    rows = t.raw.select(*LICENSEE_COLUMNS)
    fixed = repair.repair_locations_from_responses(rows, t.responses)
    return _repair_and_report(spark, "repair_locations_from_responses", rows, fixed)


def repair_before_after_counts(spark: SparkSession, d: str) -> DataFrame:
    """Non-null cells per licensee column before and after the gazetteer repair."""
    t = Inputs(spark, d)
    rows = t.raw.select(*LICENSEE_COLUMNS)
    return repair.before_after_counts(rows, repair.repair_locations(rows, t.points))


def extract_locations(spark: SparkSession, d: str) -> DataFrame:
    """One row per raw address key (null parts kept) with its first row's coordinates."""
    t = Inputs(spark, d)
    return lenient.first_location_per_address(t.raw, upper=False)


# Strict normalizer ----------------------------------------------------------------------

def normalize_violations(spark: SparkSession, d: str) -> DataFrame:
    """Violation codes with their titles; published only if violation_id is a key."""
    t = Inputs(spark, d)
    table = cut_lineage(strict.normalize_violations(t.entries).table)
    return _validate_and_publish(spark, "normalize_violations", {"violations": table},
                                 strict.violations_problems(table))["violations"]


def normalize_locations(spark: SparkSession, d: str) -> DataFrame:
    """Complete addresses with coordinates; published only if the address is a key."""
    t = Inputs(spark, d)
    table = cut_lineage(strict.normalize_locations(t.repaired).table)
    return _validate_and_publish(spark, "normalize_locations", {"locations": table},
                                 strict.locations_problems(table))["locations"]


def normalize_licensees(spark: SparkSession, d: str) -> DataFrame:
    """Licenses whose rows agree; validated against the strict locations."""
    t = Inputs(spark, d)
    table = cut_lineage(t.strict_licensees.table)
    return _validate_and_publish(spark, "normalize_licensees", {"licensees": table},
                                 strict.licensees_problems(table, t.strict_locations.table))["licensees"]


def normalize_inspections(spark: SparkSession, d: str) -> DataFrame:
    """Inspections of surviving licenses; validated as keyed on inspection_id."""
    t = Inputs(spark, d)
    licensees = cut_lineage(t.strict_licensees.table)
    table = cut_lineage(strict.normalize_inspections(t.clean_insp, licensees).table)
    return _validate_and_publish(spark, "normalize_inspections", {"inspections": table},
                                 strict.inspections_problems(table, licensees))["inspections"]


def normalize_inspection_violations(spark: SparkSession, d: str) -> DataFrame:
    """Citations of surviving inspections; both references validated."""
    t = Inputs(spark, d)
    licensees = cut_lineage(t.strict_licensees.table)
    inspections = cut_lineage(strict.normalize_inspections(t.clean_insp, licensees).table)
    table = cut_lineage(strict.normalize_inspection_violations(t.entries, inspections, t.pairs).table)
    return _validate_and_publish(spark, "normalize_inspection_violations", {"inspection_violations": table},
                                 strict.citations_problems(table, inspections, t.pairs))["inspection_violations"]


def normalize_strict(spark: SparkSession, d: str) -> DataFrame:
    """Build, validate and (only if everything passes) publish the five strict tables."""
    t = Inputs(spark, d)
    built = t.strict
    tables = {name: cut_lineage(c.table) for name, c in built.items()}
    summary = strict.strict_summary(tables)
    rows = [r.asDict() for r in summary.collect()]
    ok = strict.publish_strict(tables, rows, fresh_dir(spark, "normalize_strict"))
    return spark.createDataFrame(
        [(r["table_name"], r["n_rows"], r["n_key_violations"], r["n_fk_violations"], ok) for r in rows],
        "table_name string, n_rows bigint, n_key_violations bigint, n_fk_violations bigint, published boolean")


def repair_and_publish_strict(spark: SparkSession, d: str) -> DataFrame:
    """Publish the strict tables with licenses whose rows conflict, overruling as few rows
    of each as possible; returns the licensees with how many rows that cost. The overruled
    rows are written beside the published tables."""
    t = Inputs(spark, d)
    built = strict.overrule_conflicts(t.entries, t.repaired, t.clean_insp)
    root = fresh_dir(spark, "repair_and_publish_strict")
    overwrite(built.dropped, f"{root}/dropped_licensee_rows")
    tables = {name: cut_lineage(table) for name, table in built.tables.items()}
    counts = [r.asDict() for r in strict.strict_summary(tables).collect()]
    if not strict.publish_strict(tables, counts, root):
        log.warning("repair_and_publish_strict: not published, constraint violations %s", counts)
    return built.licensees


# Lenient normalizer -----------------------------------------------------------------------

def prepare_lenient(spark: SparkSession, d: str) -> DataFrame:
    """Licensees upper-cased, with a complete key, first row per license."""
    t = Inputs(spark, d)
    return lenient.prepare_licensees(t.repaired)


def row_index(spark: SparkSession, d: str) -> DataFrame:
    """Unnested citations with their 0-based position, first entry of each repeated citation."""
    t = Inputs(spark, d)
    return lenient.index_citations(t.entries)


def repair_references(spark: SparkSession, d: str) -> DataFrame:
    """Single-pass orphan removal; writes the repaired tables, returns the inspections."""
    fixed = Inputs(spark, d).stored_lenient
    # Tables an earlier run already stored for this input are left untouched.
    lenient.write_repaired(fixed, stable_dir(spark, "repair_references", d))
    return fixed.inspections


def cascade_orphan_removal(spark: SparkSession, d: str) -> DataFrame:
    """Orphan removal repeated until nothing dangles; per table, rows before and after."""
    t = Inputs(spark, d)
    inputs = t.lenient_inputs
    tables = {"locations": inputs.locations, "licensees": inputs.licensees, "inspections": inputs.inspections,
              "citations": inputs.citations, "violations": inputs.violations}
    _, before, after, passes = lenient.cascade_remove_orphans(tables, fresh_dir(spark, "cascade_orphan_removal"))
    log.info("cascade_orphan_removal: %d passes", passes)
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in ("locations", "licensees", "inspections", "citations", "violations")],
        "table_name string, n_before bigint, n_after bigint")


def normalize_lenient(spark: SparkSession, d: str) -> DataFrame:
    """Prepare, repair references once, store the five tables and check their keys."""
    root = fresh_dir(spark, "normalize_lenient")
    lenient.write_repaired(Inputs(spark, d).stored_lenient, root)
    return lenient.lenient_checks(lenient.read_repaired(spark, root))


# Reports -----------------------------------------------------------------------------------

def report_results(spark: SparkSession, d: str) -> DataFrame:
    """Inspections in the report area and month with result, citation count, name, address, license."""
    t = Inputs(spark, d)
    t = t.lenient
    return reports.report_results(t.inspections, t.licensees, t.locations, t.citations)


def report_violations(spark: SparkSession, d: str) -> DataFrame:
    """Cited violations of inspections in the report area and month."""
    t = Inputs(spark, d)
    t = t.lenient
    return reports.report_violations(t.inspections, t.licensees, t.locations, t.citations, t.violations)


def results_by_month(spark: SparkSession, d: str) -> DataFrame:
    """Inspections in the report area per month and result, with how many were cited."""
    t = Inputs(spark, d)
    t = t.lenient
    return reports.results_by_month(t.inspections, t.licensees, t.locations, t.citations)


def violation_citations_by_month(spark: SparkSession, d: str) -> DataFrame:
    """Citations in the report area per month and violation code."""
    t = Inputs(spark, d)
    t = t.lenient
    return reports.violation_citations_by_month(t.inspections, t.licensees, t.locations, t.citations)


def results_by_risk(spark: SparkSession, d: str) -> DataFrame:
    """Inspections in the report area per risk level and result, with citation figures."""
    t = Inputs(spark, d)
    lt = t.lenient
    return reports.results_by_risk(lt.inspections, lt.licensees, lt.locations, lt.citations)


def licensee_history(spark: SparkSession, d: str) -> DataFrame:
    """Per license, the inspection records where its name, address or risk level changed
    from the previous record (and its first record): when a license changed hands, moved
    or was re-rated."""
    t = Inputs(spark, d)
    return history.licensee_history(history.history_records(t.raw, t.rules))


def violation_counts(spark: SparkSession, d: str) -> DataFrame:
    """Citations per lenient inspection, 0 when it has none."""
    t = Inputs(spark, d)
    t = t.lenient
    return reports.violation_counts(t.inspections, t.citations)


# Audits --------------------------------------------------------------------------------------

def integrity_audit(spark: SparkSession, d: str) -> DataFrame:
    """Offender counts of every key, dependency and reference check of the staging tables."""
    t = Inputs(spark, d)
    entries = t.entries
    return audit.integrity_audit(t.clean_insp, strict.normalize_violations(entries).table,
                                 t.repaired, entries)


def discover_dependencies(spark: SparkSession, d: str) -> DataFrame:
    """Which columns of the cleaned licensee rows determine others on at least 98% of them."""
    return dependencies.discover_dependencies(Inputs(spark, d).clean_lic.drop("inspection_id"), percent=2)


def license_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Why each dropped license left the strict table: conflicting attributes or an incomplete address."""
    t = Inputs(spark, d)
    rows = t.repaired
    return audit.license_conflicts(rows, strict.normalize_licensees(rows).table)


def trace_lost_inspections(spark: SparkSession, d: str) -> DataFrame:
    """Where inspections are lost on the way to the strict tables and to the dashboard."""
    t = Inputs(spark, d)
    conflicts = audit.license_conflicts(t.repaired, strict.normalize_licensees(t.repaired).table)
    return audit.lost_inspections(t.clean_insp, conflicts, lenient.prepare_licensees(t.repaired), lenient.lenient_locations(t.repaired))


def normalizer_differences(spark: SparkSession, d: str) -> DataFrame:
    """Licenses on which the strict and lenient licensee tables disagree."""
    t = Inputs(spark, d)
    return audit.normalizer_differences(t.strict_licensees.table, t.lenient_licensees)


# Profiles --------------------------------------------------------------------------------------

def _numeric_raw(t: Inputs):
    return t.raw, prof.numeric_columns(t.raw)


def profile_info(spark: SparkSession, d: str) -> DataFrame:
    """Per raw column: position, type, row count and non-null count."""
    t = Inputs(spark, d)
    return prof.profile_info(t.raw)


def profile_nulls(spark: SparkSession, d: str) -> DataFrame:
    """Null count per raw column."""
    t = Inputs(spark, d)
    return prof.profile_nulls(t.raw)


def profile_distinct(spark: SparkSession, d: str) -> DataFrame:
    """Exact distinct non-null values per raw column."""
    t = Inputs(spark, d)
    return prof.profile_distinct(t.raw)


def profile_distinct_approx(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per raw column."""
    t = Inputs(spark, d)
    return prof.profile_distinct_approx(t.raw)


def profile_date_pattern(spark: SparkSession, d: str) -> DataFrame:
    """How many inspection dates are shaped like month/day/year."""
    t = Inputs(spark, d)
    return prof.count_matching(t.raw, "inspection_date", US_DATE_SHAPE)


def profile_point_mismatch(spark: SparkSession, d: str) -> DataFrame:
    """Complete rows whose point text disagrees with the coordinates at 7 decimals."""
    t = Inputs(spark, d)
    complete = t.raw.where(reduce(and_, [F.col(c).isNotNull() for c in t.raw.columns]))
    lat, lon = parse_point(F.col("location"))
    differs = ((lat.isNull() | lon.isNull())
               | (F.round(lat, 7) != F.round(F.col("latitude"), 7))
               | (F.round(lon, 7) != F.round(F.col("longitude"), 7)))
    return complete.agg(F.count(F.lit(1)).alias("n_complete"), F.count_if(differs).alias("n_mismatch"))


def profile_nulls_where(spark: SparkSession, d: str) -> DataFrame:
    """Joint missingness of the point and the address parts."""
    t = Inputs(spark, d)
    raw = t.raw
    return prof.nulls_where(raw, "location_null", F.col("location").isNull(), ["city", "state", "zip"]).unionByName(
        prof.nulls_where(raw, "city_or_zip_null", any_null(["city", "zip"]), ["location"]))


def profile_skew(spark: SparkSession, d: str) -> DataFrame:
    """Bias-corrected skewness of each numeric raw column."""
    t = Inputs(spark, d)
    raw, cols = _numeric_raw(t)
    return prof.profile_skew(raw, cols)


def profile_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Ten equal-width bins per numeric raw column, empty bins included."""
    t = Inputs(spark, d)
    raw, cols = _numeric_raw(t)
    return prof.profile_histogram(raw, cols)


def profile_boxplot(spark: SparkSession, d: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count per numeric raw column."""
    t = Inputs(spark, d)
    raw, cols = _numeric_raw(t)
    return prof.profile_boxplot(raw, cols)


def profile_boxplot_approx(spark: SparkSession, d: str) -> DataFrame:
    """Box-plot figures from approximate quartiles, for very large inputs."""
    t = Inputs(spark, d)
    raw, cols = _numeric_raw(t)
    return prof.profile_boxplot_approx(raw, cols)


def top_values(spark: SparkSession, d: str) -> DataFrame:
    """The ten most frequent city values with counts and ranks."""
    t = Inputs(spark, d)
    return prof.top_values(t.raw, "city", 10).select("rank", "city", "n_rows")


def profile_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """The profile of all records delivered up to each month. Each delivery is read once;
    later calls merge its stored profile."""
    _, root = feed_and_state(spark, d, "profile_deliveries")
    return delivery_profiles.running_profiles(
        delivery_profiles.add_deliveries(read_table(spark, d, "inspection_updates"), RAW_COLUMNS, root))


def map_changes_by_cleaning(spark: SparkSession, d: str) -> DataFrame:
    """Inspections that cleaning adds to, removes from or moves on the map."""
    t = Inputs(spark, d)
    # The map needs no citations, so they aren't unnested.
    inspections = t.clean_insp.distinct()
    return reports.map_changes(t.raw, inspections, t.lenient_licensees, lenient.lenient_locations(t.repaired))


def failure_follow_up(spark: SparkSession, d: str) -> DataFrame:
    """For each failed inspection, when the license next passed and how often it failed again before."""
    return visits.failure_follow_up(Inputs(spark, d).clean_insp)


def repeat_citations(spark: SparkSession, d: str) -> DataFrame:
    """Violations that a license was cited for at two or more visits in a row."""
    t = Inputs(spark, d)
    return visits.repeat_citations(t.clean_insp, t.unnested.entries)


def link_businesses(spark: SparkSession, d: str) -> DataFrame:
    """Licenses of the same business at the same place."""
    return businesses.link_businesses(Inputs(spark, d).repaired)


# Change feed -------------------------------------------------------------------------------------

def apply_inspection_updates(spark: SparkSession, d: str) -> DataFrame:
    """Merge the change feed into the raw records and publish the merged table."""
    t = Inputs(spark, d)
    events = read_table(spark, d, "inspection_updates")
    merged = updates.apply_updates(t.raw, events)
    mark = updates.high_water_mark(events).first()
    # A new version replaces the previous merged table atomically.
    root = stable_dir(spark, "apply_inspection_updates", d)
    folder = publish({"food_inspections": merged}, root,
                     {"max_published_at": mark["max_published_at"], "max_update_id": mark["max_update_id"]})
    return spark.read.parquet(f"{folder}/food_inspections")


def refresh_lenient_tables(spark: SparkSession, d: str) -> DataFrame:
    """Bring the published lenient tables up to date with the change feed; returns what
    changed in each. The first call builds them; another one finds nothing new in the same
    feed. Readers see the earlier tables until all five are complete."""
    t = Inputs(spark, d)
    # Another export, rule table or gazetteer makes other tables.
    state = end_to_end.input_state(spark, d, ["food_inspections", "edit_rules", "address_points"])
    # Tables stored before citations had their titles are not read.
    store = refresh.stored_tables(spark, stable_dir(spark, "refresh_lenient_tables", f"{d}#{state}#titles"))
    events = t.table("inspection_updates")
    if not store.tables:
        refresh.build(store, t.raw, events, t.rules, t.points)
    return refresh.apply(store, events, t.rules, t.points)


def run_end_to_end(spark: SparkSession, d: str) -> DataFrame:
    """Raw export to five validated tables, restartable and published all or nothing."""
    # The run folder is fixed per input and its content, so calling the job again resumes
    # the same run, while a new export at the same place starts another.
    return end_to_end.run_pipeline(spark, d, root=stable_dir(spark, "run_end_to_end", f"{d}#{end_to_end.input_state(spark, d)}"))
