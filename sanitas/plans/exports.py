"""What changed between two full exports of the inspection records, and the change feed that
turns the first into the second.

The records of an inspection are its distinct rows: exact repeats count once, and null
equals null. Exports are compared by digests of their rows, so a comparison shuffles ids and
digests; whole records move only for the inspections that differ.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.ordered import rows_before
from sanitas.session import cut_lineage
from sanitas.sources.tables import RAW_COLUMNS

OLD, NEW = 1, 2  # bits, so that 3 stands for both exports
EVENT_COLUMNS = ["update_id", "published_at", "change_type", *RAW_COLUMNS]


def _digest() -> F.Column:
    return F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)


def _both(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.select(*RAW_COLUMNS, F.lit(OLD).alias("export")).unionByName(new.select(*RAW_COLUMNS, F.lit(NEW).alias("export")))


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per inspection whose records differ, as a written table: whether it was added,
    removed or changed, and for changed ones the columns whose distinct values differ,
    joined by commas (none if only their combinations do)."""
    rows = _both(old, new)
    versions = rows.groupBy("inspection_id", _digest().alias("digest")).agg(F.bit_or("export").alias("found_in"))
    changes = cut_lineage(versions.groupBy("inspection_id").agg(F.bit_or("found_in").alias("found_in"), F.max(F.col("found_in") != OLD | NEW).alias("differs"))
                          .where("differs").select("inspection_id", F.when(F.col("found_in") == OLD, "removed").when(F.col("found_in") == NEW, "added")
                                                   .otherwise("changed").alias("change")), "export_changes")
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(RAW_COLUMNS)])
    values = (rows.join(changes.where("change = 'changed'"), "inspection_id", "left_semi")
              .select("inspection_id", "export", F.inline(cells))
              .groupBy("inspection_id", "position", "value").agg(F.bit_or("export").alias("found_in")))
    names = F.array(*map(F.lit, RAW_COLUMNS))
    columns = values.where(F.col("found_in") != OLD | NEW).groupBy("inspection_id").agg(
        F.array_sort(F.collect_set("position")).alias("positions")).select(  # one entry per column at most
        "inspection_id", F.array_join(F.transform("positions", lambda i: names[i]), ",").alias("columns"))
    return cut_lineage(changes.join(columns, "inspection_id", "left").select(
        "inspection_id", "change", F.when(F.col("change") == "changed", F.coalesce("columns", F.lit(""))).alias("changed_columns")), "export_changes")


def change_events(new: DataFrame, changes: DataFrame, published_at: datetime, last_update_id: int = 0) -> DataFrame:
    """The events that bring the old export to the state of ``new``: a delete for each removed
    inspection, and an upsert with the full record for each record of an added or changed one.
    Their update_ids follow ``last_update_id`` without gaps."""
    kept = changes.where("change <> 'removed'")
    upserts = new.select(*RAW_COLUMNS).join(kept, "inspection_id", "left_semi").dropDuplicates().withColumn("change_type", F.lit("upsert"))
    deletes = changes.where("change = 'removed'").select("inspection_id", F.lit("delete").alias("change_type"))
    events = deletes.unionByName(upserts, allowMissingColumns=True).withColumn("_digest", _digest())
    return rows_before(events, ["inspection_id", "_digest"], name="_before").withColumns({
        "update_id": F.col("_before") + last_update_id + 1, "published_at": F.lit(published_at)}).select(*EVENT_COLUMNS)


def apply_events(old: DataFrame, events: DataFrame) -> DataFrame:
    """``old`` with the records of the inspections in ``events`` replaced by those there. An
    inspection may have several; where each has one, merging the events as those of the
    publisher's feed gives the same table."""
    untouched = old.select(*RAW_COLUMNS).join(events.select("inspection_id").distinct(), "inspection_id", "left_anti")
    return untouched.select(*RAW_COLUMNS).unionByName(events.where("change_type = 'upsert'").select(*RAW_COLUMNS))
