"""The lenient normalizer: resolve conflicts by keeping the first row per key instead of
dropping the key, remove orphans once against the unrepaired parents, then check keys.

"First" is always an explicit order (smallest inspection_id, then the other columns,
nulls last), never file order, and is computed with an aggregation over a struct so
that hot keys are combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators.filters import all_present
from sanitas.operators.integrity import duplicate_keys, foreign_key_violations
from sanitas.operators.ordered import first_per_key, rows_before
from sanitas.session import cut_lineage
from sanitas.sources.store import create_if_absent
from sanitas.sources.tables import ADDRESS_KEY, LICENSEE_COLUMNS

UPPER_CASED = ["dba_name", "aka_name", "state", "city", "address"]


def prepare_licensees(rows: DataFrame) -> DataFrame:
    """Upper-case names and address parts, drop rows lacking license, address or zip, and
    keep the first row per license."""
    upper = rows.select(*[F.upper(F.col(c)).alias(c) if c in UPPER_CASED else F.col(c) for c in LICENSEE_COLUMNS])
    kept = upper.where(all_present(["license_no", "address", "zip"]))
    order = ["inspection_id", "dba_name", "aka_name", "facility_type", "address", "city", "state", "zip",
             "latitude", "longitude"]
    return first_per_key(kept, ["license_no"], order).select(*LICENSEE_COLUMNS)


def first_location_per_address(rows: DataFrame, upper: bool) -> DataFrame:
    """One row per (address, city, state, zip) with the coordinates of its first row
    (smallest inspection_id, then latitude, then longitude, nulls last). Null key parts
    are kept as a value unless the caller filtered them."""
    src = rows
    if upper:
        src = src.select(*[F.upper(F.col(c)).alias(c) if c in ("address", "city", "state") else F.col(c)
                           for c in rows.columns])
    picked = first_per_key(src.select(*ADDRESS_KEY, "inspection_id", "latitude", "longitude"),
                           ADDRESS_KEY, ["inspection_id", "latitude", "longitude"])
    return picked.select(*ADDRESS_KEY, "latitude", "longitude")


def lenient_locations(rows: DataFrame) -> DataFrame:
    """Locations for the lenient tables: address parts upper-cased, rows with a null key
    part dropped, the first row's coordinates per address."""
    upper = rows.select(*[F.upper(F.col(c)).alias(c) if c in ("address", "city", "state") else F.col(c)
                          for c in rows.columns])
    return first_location_per_address(upper.where(all_present(ADDRESS_KEY)), upper=False)


def index_citations(entries: DataFrame) -> DataFrame:
    """0-based positions of the unnested entries in (inspection_id, entry_no,
    violation_id, violation_comments) order, then one row per distinct citation
    (inspection_id, violation_id, violation_comments) with its smallest position."""
    order = ["inspection_id", "entry_no", "violation_id", "violation_comments"]
    counted = entries.groupBy(*order).agg(F.count(F.lit(1)).alias("_dup"))
    indexed = rows_before(counted, order, weight="_dup", name="index")
    return indexed.groupBy("inspection_id", "violation_id", "violation_comments").agg(
        F.min("index").alias("index")).select("index", "inspection_id", "violation_id", "violation_comments")


@dataclass
class LenientInputs:
    locations: DataFrame
    licensees: DataFrame
    inspections: DataFrame
    citations: DataFrame
    violations: DataFrame


def build_inputs(repaired: DataFrame, clean_insp: DataFrame, entries: DataFrame, pairs: DataFrame) -> LenientInputs:
    return LenientInputs(
        locations=lenient_locations(repaired),
        licensees=prepare_licensees(repaired),
        inspections=clean_insp.distinct(),
        citations=index_citations(entries),
        violations=pairs,
    )


def written(inputs: LenientInputs) -> LenientInputs:
    """The inputs as stored tables, so that steps which read them twice compute them once."""
    return LenientInputs(*[cut_lineage(getattr(inputs, f.name), "lenient_inputs") for f in fields(inputs)])


@dataclass
class Repaired:
    inspections: DataFrame
    citations: DataFrame
    licensees: DataFrame
    locations: DataFrame
    violations: DataFrame


def repair_references(inputs: LenientInputs) -> Repaired:
    """Remove orphans once, each table against its unrepaired parents: inspections of an
    unknown license, citations of an unknown inspection or code, licensees at an unknown
    address. A null reference never matches. Locations and codes are kept unchanged."""
    codes = inputs.violations.select("violation_id").distinct()
    inspections = inputs.inspections.join(inputs.licensees.select("license_no"), "license_no", "left_semi").select(
        *inputs.inspections.columns)
    citations = (inputs.citations
                 .join(inputs.inspections.select("inspection_id").distinct(), "inspection_id", "left_semi")
                 .join(codes, "violation_id", "left_semi")
                 .select(*inputs.citations.columns))
    licensees = licensees_with_location(inputs.licensees, inputs.locations)
    return Repaired(inspections, citations, licensees, inputs.locations, inputs.violations)


def licensees_with_location(licensees: DataFrame, locations: DataFrame) -> DataFrame:
    """Licensees whose four address parts equal a location's (a null part never does)."""
    return licensees.join(locations.select(*ADDRESS_KEY).distinct(), ADDRESS_KEY, "left_semi").select(
        *licensees.columns)


def write_repaired(repaired: Repaired, root: str) -> dict[str, bool]:
    """Store the repaired tables unless they already exist: an earlier run's tables are
    left untouched."""
    return {
        "inspections": create_if_absent(repaired.inspections, f"{root}/inspections"),
        "citations": create_if_absent(repaired.citations, f"{root}/citations"),
        "licensees": create_if_absent(repaired.licensees, f"{root}/licensees"),
        "violations": create_if_absent(repaired.violations, f"{root}/violations"),
        "locations": create_if_absent(repaired.locations, f"{root}/locations"),
    }


def read_repaired(spark: SparkSession, root: str) -> Repaired:
    """The tables that ``write_repaired`` stored."""
    return Repaired(*[spark.read.parquet(f"{root}/{f.name}") for f in fields(Repaired)])


# Each reference: (child, child columns, parent, parent columns).
CASCADE_REFERENCES = [
    ("licensees", ADDRESS_KEY, "locations", ADDRESS_KEY),
    ("inspections", ["license_no"], "licensees", ["license_no"]),
    ("citations", ["inspection_id"], "inspections", ["inspection_id"]),
    ("citations", ["violation_id"], "violations", ["violation_id"]),
]


def cascade_remove_orphans(tables: dict[str, DataFrame], root: str, references=CASCADE_REFERENCES
                           ) -> tuple[dict[str, DataFrame], dict[str, int], dict[str, int], int]:
    """Remove rows with a dangling (or null) reference, pass after pass, until a pass
    removes nothing; the result is the largest orphan-free subset, whatever the order of
    removal. Every pass writes its tables once, as ``<root>/<table>/pass-<n>``, so plans do
    not grow with the pass count and rows are counted in written tables; the last pass
    written of each table is the result.

    Returns the reduced tables, the row counts before and after, and the pass count."""
    def store(df: DataFrame, name: str, n: int) -> DataFrame:
        df.write.parquet(f"{root}/{name}/pass-{n}")
        return df.sparkSession.read.parquet(f"{root}/{name}/pass-{n}")

    current = {name: store(df, name, 0) for name, df in tables.items()}
    before = row_counts(current)
    counts = dict(before)
    passes = 0
    # Every pass only removes rows, so the loop ends; on a reference graph without
    # cycles the second pass finds nothing left to remove.
    while True:
        passes += 1
        removed = 0
        for child in dict.fromkeys(c for c, _, _, _ in references):
            survivors = current[child]
            for c, ckeys, parent, pkeys in references:
                if c != child:
                    continue
                survivors = survivors.join(
                    current[parent].select(*[F.col(p).alias(k) for p, k in zip(pkeys, ckeys)]).distinct(),
                    ckeys, "left_semi")
            survivors = store(survivors.select(*current[child].columns), child, passes)
            n = survivors.count()
            removed += counts[child] - n
            counts[child], current[child] = n, survivors
        if removed == 0:
            break
    return current, before, counts, passes


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: r["n"] for r in union.collect()}


def lenient_checks(repaired: Repaired) -> DataFrame:
    """Declare and check the lenient keys and foreign keys: one row per constraint with
    its number of offending keys or rows."""
    checks = [
        ("locations", "primary_key", ",".join(ADDRESS_KEY), duplicate_keys(repaired.locations, ADDRESS_KEY, True)),
        ("licensees", "primary_key", "license_no", duplicate_keys(repaired.licensees, ["license_no"], True)),
        ("inspections", "primary_key", "inspection_id", duplicate_keys(repaired.inspections, ["inspection_id"], True)),
        ("violations", "primary_key", "violation_id", duplicate_keys(repaired.violations, ["violation_id"], True)),
        ("citations", "primary_key", "index", duplicate_keys(repaired.citations, ["index"], True)),
        ("licensees", "foreign_key", "locations", foreign_key_violations(repaired.licensees, repaired.locations, ADDRESS_KEY)),
        ("inspections", "foreign_key", "licensees", foreign_key_violations(repaired.inspections, repaired.licensees, ["license_no"])),
        ("citations", "foreign_key", "violations", foreign_key_violations(repaired.citations, repaired.violations, ["violation_id"])),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_violations")).select(
        F.lit(t).alias("table_name"), F.lit(kind).alias("constraint"), F.lit(cols).alias("columns"),
        F.col("n_violations").cast("bigint")) for t, kind, cols, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows ``old`` and ``new`` have, and how many were removed and added. Rows are
    compared whole and as often as they repeat."""
    both = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    rows = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    return rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(label) for n, label in [
        (F.col("_old"), "n_before"), (F.greatest(F.col("_old") - F.col("_new"), F.lit(0)), "n_removed"),
        (F.greatest(F.col("_new") - F.col("_old"), F.lit(0)), "n_added"), (F.col("_new"), "n_after")]]).select(
        F.lit(name).alias("table_name"), "*")


def table_changes(before: Repaired, after: Repaired) -> DataFrame:
    """What changed in each table; citations are compared without their position."""
    return reduce(DataFrame.unionByName, [
        row_changes(f.name, *(getattr(t, f.name).drop("index") for t in (before, after))) for f in fields(before)])
