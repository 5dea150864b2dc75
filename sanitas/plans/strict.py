"""The strict normalizer: five keyed tables, every constraint validated before anything is
published, and published all together or not at all.

Conflicts are never resolved silently: a license whose rows disagree is dropped (with
its inspections), and a key found on two rows fails validation and is reported.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.agreement import disagreeing, largest_agreement
from sanitas.operators.filters import all_nonempty, all_present
from sanitas.operators.integrity import duplicate_keys, foreign_key_violations, orphans
from sanitas.operators.relational import consistent_entities
from sanitas.session import cut_lineage
from sanitas.sources.store import publish
from sanitas.sources.tables import ADDRESS_KEY, LICENSEE_ATTRIBUTES

LOCATION_COLUMNS = ADDRESS_KEY + ["latitude", "longitude"]


@dataclass
class Checked:
    """A built table with the offending keys of each of its constraints."""
    table: DataFrame
    problems: dict[str, DataFrame] = field(default_factory=dict)


def violations_problems(pairs: DataFrame) -> dict[str, DataFrame]:
    return {"primary_key": duplicate_keys(pairs, ["violation_id"], name="n_titles")}


def normalize_violations(entries: DataFrame) -> Checked:
    """Distinct (violation_id, violation_title) pairs; violation_id must be a key."""
    pairs = entries.select("violation_id", "violation_title").distinct()
    return Checked(pairs, violations_problems(pairs))


def locations_problems(locs: DataFrame) -> dict[str, DataFrame]:
    return {"primary_key": duplicate_keys(locs, ADDRESS_KEY)}


def normalize_locations(rows: DataFrame) -> Checked:
    """Distinct complete addresses with their coordinates; the four parts must be a key."""
    locs = rows.where(all_nonempty(ADDRESS_KEY)).select(*LOCATION_COLUMNS).distinct()
    return Checked(locs, locations_problems(locs))


def licensees_problems(table: DataFrame, locations: DataFrame | None) -> dict[str, DataFrame]:
    problems = {"primary_key": duplicate_keys(table, ["license_no"])}
    if locations is not None:
        problems["foreign_key_location"] = foreign_key_violations(table, locations, ADDRESS_KEY)
    return problems


def normalize_licensees(rows: DataFrame, locations: DataFrame | None = None) -> Checked:
    """Licenses whose rows agree on all seven attributes (null counting as a value), kept
    only when the agreed address is complete. Agreement is decided first, so an
    incomplete row cannot hide a conflict."""
    agreed = consistent_entities(rows.where(F.col("license_no").isNotNull()), "license_no", LICENSEE_ATTRIBUTES)
    table = agreed.where(all_nonempty(ADDRESS_KEY))
    return Checked(table, licensees_problems(table, locations))


def inspections_problems(rows: DataFrame, licensees: DataFrame) -> dict[str, DataFrame]:
    return {
        "primary_key": duplicate_keys(rows, ["inspection_id"]),
        "foreign_key_license": foreign_key_violations(rows, licensees, ["license_no"]),
    }


def normalize_inspections(inspections: DataFrame, licensees: DataFrame) -> Checked:
    """Distinct cleaned inspections of surviving licenses; inspection_id must be a key."""
    rows = inspections.distinct().join(licensees.select("license_no"), "license_no", "left_semi").select(
        *inspections.columns)
    return Checked(rows, inspections_problems(rows, licensees))


def citations_problems(rows: DataFrame, inspections: DataFrame, violations: DataFrame) -> dict[str, DataFrame]:
    return {
        "foreign_key_inspection": foreign_key_violations(rows, inspections, ["inspection_id"]),
        "foreign_key_violation": foreign_key_violations(rows, violations, ["violation_id"]),
        "not_null": rows.where(~all_present(["inspection_id", "violation_id"])),
    }


def normalize_inspection_violations(entries: DataFrame, inspections: DataFrame,
                                    violations: DataFrame) -> Checked:
    """Every cited violation of a surviving inspection, duplicates kept."""
    rows = entries.join(inspections.select("inspection_id").distinct(), "inspection_id", "left_semi").select(
        "inspection_id", "violation_id", "violation_comments")
    return Checked(rows, citations_problems(rows, inspections, violations))


STRICT_ORDER = ["violations", "locations", "licensees", "inspections", "inspection_violations"]
STRICT_KEYS = {
    "violations": ["violation_id"],
    "locations": ADDRESS_KEY,
    "licensees": ["license_no"],
    "inspections": ["inspection_id"],
    "inspection_violations": [],
}


def build_strict(entries: DataFrame, repaired_licensees: DataFrame, clean_insp: DataFrame) -> dict[str, Checked]:
    """Build the five strict tables, parents before children."""
    violations = normalize_violations(entries)
    locations = normalize_locations(repaired_licensees)
    licensees = normalize_licensees(repaired_licensees, locations.table)
    inspections = normalize_inspections(clean_insp, licensees.table)
    citations = normalize_inspection_violations(entries, inspections.table, violations.table)
    return {"violations": violations, "locations": locations, "licensees": licensees,
            "inspections": inspections, "inspection_violations": citations}


def one_row_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """One of the rows of each key, with the columns of ``table``; rows with values rather
    than nulls are preferred."""
    others = [c for c in table.columns if c not in keys]
    picked = table.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in table.columns])


@dataclass
class Overruled:
    """Strict tables that keep every license they can, what it cost, and the rows it cost."""
    tables: dict[str, DataFrame]
    licensees: DataFrame
    dropped: DataFrame


def overrule_conflicts(entries: DataFrame, repaired_licensees: DataFrame, clean_insp: DataFrame) -> Overruled:
    """The five strict tables, with licenses whose rows conflict. Each license has the
    values of its largest set of rows that agree and give a whole address. An address that
    only several rows together give becomes a location without coordinates. ``dropped``
    holds the licensee rows outside these sets, also of licenses without such a set."""
    licensees = cut_lineage(largest_agreement(repaired_licensees, "license_no", LICENSEE_ATTRIBUTES, ADDRESS_KEY), "agreement")
    unknown = repaired_licensees.where("license_no IS NOT NULL").join(licensees, "license_no", "left_anti")
    dropped = disagreeing(repaired_licensees, licensees, "license_no", LICENSEE_ATTRIBUTES).unionByName(unknown.select(*repaired_licensees.columns))

    table = licensees.select("license_no", *LICENSEE_ATTRIBUTES)
    pieced = table.select(*ADDRESS_KEY, *[F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude")])
    violations = one_row_per_key(normalize_violations(entries.where("violation_id IS NOT NULL")).table, ["violation_id"])
    locations = one_row_per_key(normalize_locations(repaired_licensees).table.unionByName(pieced), ADDRESS_KEY)
    inspections = one_row_per_key(normalize_inspections(clean_insp.where("inspection_id IS NOT NULL"), table).table, ["inspection_id"])
    citations = normalize_inspection_violations(entries, inspections, violations).table
    return Overruled({"violations": violations, "locations": locations, "licensees": table, "inspections": inspections,
                      "inspection_violations": citations}, licensees, dropped)


def strict_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, key violations (duplicated key values plus rows with a null key
    part) and foreign-key violations. Built as one union of small aggregates."""
    fks = {
        "licensees": [("locations", ADDRESS_KEY)],
        "inspections": [("licensees", ["license_no"])],
        "inspection_violations": [("inspections", ["inspection_id"]), ("violations", ["violation_id"])],
    }
    parts = []
    for name in STRICT_ORDER:
        t = tables[name]
        keys = STRICT_KEYS[name]
        n_rows = t.agg(F.count(F.lit(1)).alias("n_rows"))
        if keys:
            null_keys = t.agg(F.count_if(~all_present(keys)).alias("n"))
            dup = duplicate_keys(t, keys, include_null=False).agg(F.count(F.lit(1)).alias("n"))
            key_v = null_keys.unionByName(dup).agg(F.sum("n").alias("n_key_violations"))
        else:
            key_v = t.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n_key_violations"))
        fk_parts = [orphan_rows(t, tables[parent], k).agg(F.count(F.lit(1)).alias("n"))
                    for parent, k in fks.get(name, [])]
        if fk_parts:
            fk = fk_parts[0]
            for extra in fk_parts[1:]:
                fk = fk.unionByName(extra)
            fk = fk.agg(F.sum("n").alias("n_fk_violations"))
        else:
            fk = t.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n_fk_violations"))
        row = (n_rows.withColumn("_k", F.lit(1))
               .join(key_v.withColumn("_k", F.lit(1)), "_k")
               .join(fk.withColumn("_k", F.lit(1)), "_k")
               .select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
                       F.col("n_key_violations").cast("bigint"), F.col("n_fk_violations").cast("bigint")))
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose foreign key matches no parent; a reference with a null part matches none."""
    return orphans(child, parent, keys)


def publish_strict(tables: dict[str, DataFrame], summary_rows: list, root: str) -> bool:
    """Publish all five tables into a fresh version when every count is zero."""
    ok = all(r["n_key_violations"] == 0 and r["n_fk_violations"] == 0 for r in summary_rows)
    if ok:
        publish(tables, root, {"kind": "strict"})
    return ok
