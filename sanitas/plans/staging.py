"""From the raw export to typed staging tables.

* ``split_tables``      – vertical split into licensee-location, inspection and packed
                          violation tables (every row kept, the point text dropped).
* ``clean_inspections`` – ids, license sentinel, blank risk and dates typed.
* ``clean_licensees``   – ordered, frequency-gated edit rules, license parsed, state defaulted.
* ``unnest_violations`` – packed citation text to one row per cited violation, with a
                          rejects table for pieces whose id is not a number.

All of these are narrow (per-row) transformations except the gated edits, which need
value counts; none of them reorders or drops input rows unless stated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.parse import blank_to_null, license_number, us_or_iso_date
from sanitas.functions.text import collapse_ws, empty_to_null, strip_ws
from sanitas.operators.edits import apply_edit_rules
from sanitas.sources.tables import INSPECTION_COLUMNS, LICENSEE_COLUMNS, PACKED_VIOLATION_COLUMNS

COMMENT_MARKER = "- Comments:"
PIECE_SEPARATOR = "|"
DEFAULT_STATE = "IL"


@dataclass
class StagingTables:
    licensees: DataFrame
    inspections: DataFrame
    packed_violations: DataFrame


def split_tables(raw: DataFrame) -> StagingTables:
    """Project the wide export into the three staging tables; values are unchanged."""
    return StagingTables(
        licensees=raw.select(*LICENSEE_COLUMNS),
        inspections=raw.select(*INSPECTION_COLUMNS),
        packed_violations=raw.select(*PACKED_VIOLATION_COLUMNS),
    )


def clean_inspections(inspections: DataFrame) -> DataFrame:
    """Type the inspection columns: license ``0`` and non-numbers become null, an empty
    risk becomes null, dates are parsed (month first) with impossible dates as null."""
    return inspections.select(
        F.col("inspection_id").cast("bigint").alias("inspection_id"),
        license_number(F.col("license_no")).alias("license_no"),
        blank_to_null(F.col("risk")).alias("risk"),
        us_or_iso_date(F.col("inspection_date")).alias("inspection_date"),
        F.col("inspection_type"),
        F.col("results"),
    )


def date_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose date text is present but does not parse as a real date."""
    return raw.where(F.col("inspection_date").isNotNull()
                     & us_or_iso_date(F.col("inspection_date")).isNull()).select("inspection_id", "inspection_date")


def clean_licensees(licensees: DataFrame, rules: DataFrame, gate_counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply the edit rules, then parse the license number and default a blank state.
    ``gate_counts`` is needed where ``licensees`` are only a part of the table."""
    edited = apply_edit_rules(licensees.select(*LICENSEE_COLUMNS), rules, gate_counts=gate_counts)
    return edited.select(
        "inspection_id", "dba_name", "aka_name",
        license_number(F.col("license_no")).alias("license_no"),
        "facility_type", "address", "city",
        F.when(F.col("state").isNull() | (F.col("state") == ""), F.lit(DEFAULT_STATE))
         .otherwise(F.col("state")).alias("state"),
        "zip", "latitude", "longitude",
    )


def _pieces(packed: DataFrame, extra: list[str]) -> DataFrame:
    """One row per piece of the packed text: the split is a narrow generator, no shuffle."""
    pieces = packed.select(*extra, "inspection_id",
                           F.posexplode(F.split(F.col("violations"), r"\|", -1)).alias("_pos", "piece"))
    at = F.instr(F.col("piece"), COMMENT_MARKER)
    head = F.when(at > 0, F.expr("substring(piece, 1, instr(piece, '- Comments:') - 1)")).otherwise(F.col("piece"))
    comments = F.when(at > 0, F.expr("substring(piece, instr(piece, '- Comments:') + 11)"))
    pieces = pieces.withColumn("_head", head).withColumn("_comments", comments)
    dot = F.instr(F.col("_head"), ".")
    id_text = strip_ws(F.when(dot > 0, F.expr("substring(_head, 1, instr(_head, '.') - 1)")).otherwise(F.col("_head")))
    title = F.when(dot > 0, F.expr("substring(_head, instr(_head, '.') + 1)"))
    return pieces.select(
        *extra, "inspection_id", (F.col("_pos") + 1).cast("int").alias("entry_no"), "piece",
        id_text.alias("_id"),
        F.when(id_text.rlike(r"^[0-9]+\z"), id_text.try_cast("bigint")).alias("violation_id"),
        empty_to_null(strip_ws(title)).alias("violation_title"),
        empty_to_null(collapse_ws(strip_ws(F.col("_comments")))).alias("violation_comments"))


@dataclass
class Unnested:
    entries: DataFrame
    rejects: DataFrame


def unnest_violations(packed: DataFrame, extra: list[str] | None = None) -> Unnested:
    """Split packed citations at every ``|``; in each piece the text before the first
    ``- Comments:`` is the head and the rest the comments; the head splits at its first
    ``.`` into id and title. Outer whitespace is removed, comment whitespace runs become
    one space, empty results are null. Pieces with a blank id are dropped; pieces whose
    id is not all digits go to the rejects."""
    extra = extra or []
    pieces = _pieces(packed, extra)
    nonblank = pieces.where(F.col("_id") != "")
    entries = nonblank.where(F.col("violation_id").isNotNull()).select(
        *extra, "inspection_id", "entry_no", "violation_id", "violation_title", "violation_comments")
    rejects = nonblank.where(F.col("violation_id").isNull()).select(*extra, "inspection_id", "entry_no", "piece")
    return Unnested(entries, rejects)


def typed_entries(rows: DataFrame) -> Unnested:
    """Entries whose violation_id is still text: those with a number as id, and the rejects.
    Empty titles and comments become null."""
    number = strip_ws(F.col("violation_id"))
    numeric = number.rlike(r"^[0-9]+\z")
    return Unnested(rows.where(numeric).withColumns({
        "violation_id": number.try_cast("bigint"), "violation_title": empty_to_null(F.col("violation_title")),
        "violation_comments": empty_to_null(F.col("violation_comments"))}), rows.where(~numeric))


ENTRY_COLUMNS = ["inspection_id", "entry_no", "violation_id", "violation_title", "violation_comments"]
REJECT_COLUMNS = ["inspection_id", "entry_no", "piece"]


def write_unnested(packed: DataFrame, path: str, extra: list[str] | None = None) -> Unnested:
    """Unnest in one pass and write entries and rejects as the two parts of one table
    (``kind=entry`` and ``kind=reject``); returns readers of both."""
    extra = extra or []
    pieces = _pieces(packed, extra).where(F.col("_id") != "")
    kind = F.when(F.col("violation_id").isNotNull(), F.lit("entry")).otherwise(F.lit("reject"))
    out = pieces.select(*extra, *ENTRY_COLUMNS,
                        F.when(F.col("violation_id").isNull(), F.col("piece")).alias("piece"), kind.alias("kind"))
    out.write.mode("overwrite").partitionBy("kind").parquet(path)
    # With the schema given, a table without any row can be read too.
    written = packed.sparkSession.read.schema(out.schema).parquet(path)
    return Unnested(written.where("kind = 'entry'").select(*extra, *ENTRY_COLUMNS),
                    written.where("kind = 'reject'").select(*extra, *REJECT_COLUMNS))
