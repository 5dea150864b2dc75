"""The whole workflow as one restartable run.

raw export + change feed -> merged raw -> staging split -> cleaned inspections and
licensees, unnested citations -> repaired locations -> five strict tables -> validated
-> published together, or not at all.

Every stage is written under the run folder before the next one reads it. Rerunning with
the same ``run_id`` skips stages that already completed, so a run that died part-way
resumes from its last finished stage instead of starting over; and each stage boundary
also cuts the lineage that a lost executor would otherwise recompute.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.plans import repair, staging, strict, updates
from sanitas.session import work_root
from sanitas.sources.store import current_version, table_exists
from sanitas.sources.tables import INSPECTION_COLUMNS, LICENSEE_COLUMNS, read_raw, read_table, table_path


def _stage(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    path = f"{root}/stages/{name}"
    if not table_exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INPUTS = ("food_inspections", "inspection_updates", "edit_rules", "address_points")


def input_state(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> str:
    """Changes whenever a file of the input tables is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, n) for n in names or INPUTS])
    state = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    return "-".join(map(str, state.agg(F.count("h"), F.sum("h")).first()))


def run_pipeline(spark: SparkSession, data_dir: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """Run (or resume) the workflow; returns one row per published table with its row
    count, key and foreign-key violation counts and whether the set was published.

    ``root`` (or ``run_id`` under the working root) names the run folder; running again
    with the same folder resumes after the last completed stage."""
    if root is None:
        root = f"{work_root(spark)}/run_end_to_end/{run_id or uuid.uuid4().hex[:12]}"

    raw = _stage(spark, root, "raw", lambda: updates.apply_updates(
        read_raw(spark, data_dir), read_table(spark, data_dir, "inspection_updates")))
    split = staging.split_tables(raw)
    insp = _stage(spark, root, "clean_inspections",
                  lambda: staging.clean_inspections(split.inspections.select(*INSPECTION_COLUMNS)))
    lic = _stage(spark, root, "clean_licensees", lambda: staging.clean_licensees(
        split.licensees.select(*LICENSEE_COLUMNS), read_table(spark, data_dir, "edit_rules")))
    unnested = staging.unnest_violations(split.packed_violations)
    entries = _stage(spark, root, "citations", lambda: unnested.entries)
    _stage(spark, root, "citation_rejects", lambda: unnested.rejects)
    repaired = _stage(spark, root, "repaired_licensees", lambda: repair.repair_locations(
        lic, read_table(spark, data_dir, "address_points")))

    built = strict.build_strict(entries, repaired, insp)
    tables = {name: _stage(spark, root, f"strict_{name}", lambda c=c: c.table) for name, c in built.items()}
    summary = [r.asDict() for r in strict.strict_summary(tables).collect()]
    published_root = f"{root}/published"
    published = current_version(spark, published_root) is not None
    if not published:
        published = strict.publish_strict(tables, summary, published_root)
    return spark.createDataFrame(
        [(r["table_name"], r["n_rows"], r["n_key_violations"], r["n_fk_violations"], published) for r in summary],
        "table_name string, n_rows bigint, n_key_violations bigint, n_fk_violations bigint, published boolean")
