"""Merging the change feed into the raw record table.

Per inspection_id, the winning event is the one with the latest ``published_at``, ties
by the largest ``update_id``; redelivered copies of an event share its update_id and so
cannot change the winner. A delete winner removes every base row of the id, an upsert
winner replaces them with exactly one row. Ids without events keep their base rows.

Choosing the winner is a max over a struct, so it is associative and idempotent: the
feed can be applied in any order, in any batching, or twice, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import fresh_dir
from sanitas.sources.ranged import RangedTables
from sanitas.sources.tables import RAW_COLUMNS

RECORD_COLUMNS = [c for c in RAW_COLUMNS if c != "inspection_id"]


def winners(events: DataFrame) -> DataFrame:
    """The winning event per inspection_id, with its change type and record columns."""
    packed = F.struct(F.col("published_at"), F.col("update_id"), F.col("change_type"),
                      *[F.col(c) for c in RECORD_COLUMNS])
    best = events.groupBy("inspection_id").agg(F.max(packed).alias("_w"))
    return best.select("inspection_id", F.col("_w.published_at").alias("published_at"),
                       F.col("_w.update_id").alias("update_id"), F.col("_w.change_type").alias("change_type"),
                       *[F.col(f"_w.{c}").alias(c) for c in RECORD_COLUMNS])


def merge_winners(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine stored winners with the winners of a new batch of events."""
    new = winners(batch)
    if previous is None:
        return new
    return winners(previous.unionByName(new))


def apply_winners(base: DataFrame, won: DataFrame) -> DataFrame:
    """Base rows of ids without events, plus one row per upsert winner."""
    untouched = base.join(won.select("inspection_id"), "inspection_id", "left_anti").select(*RAW_COLUMNS)
    upserts = won.where(F.col("change_type") == "upsert").select(*RAW_COLUMNS)
    return untouched.unionByName(upserts)


def apply_updates(base: DataFrame, events: DataFrame) -> DataFrame:
    """The merged table: ``base`` with every event of ``events`` applied."""
    return apply_winners(base.select(*RAW_COLUMNS), winners(events))


def high_water_mark(events: DataFrame) -> DataFrame:
    """The highest published_at and update_id applied, for the merge record."""
    return events.agg(F.max("published_at").alias("max_published_at"), F.max("update_id").alias("max_update_id"),
                      F.count(F.lit(1)).alias("n_events"))


# Merging into stored tables: the records, and a mark of the last event applied to each id.
STORED_KEYS = {"records": "inspection_id", "marks": "inspection_id"}
MARK_COLUMNS = ["inspection_id", "published_at", "update_id"]


def first_tables(base: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """What to store before any of ``events`` is applied."""
    return {"records": base.select(*RAW_COLUMNS), "marks": events.select(*MARK_COLUMNS).limit(0)}


def news(store: RangedTables, events: DataFrame) -> DataFrame:
    """The winning events that are newer than what ``store`` has of their inspections, as a
    written table. Events that were applied before, or that come after a newer one, are none."""
    path = fresh_dir(store.spark, "events")
    winners(events).write.parquet(path)
    won = store.spark.read.parquet(path)
    marks = store.read("marks", store.keys_of("marks", won)).select("inspection_id", F.struct("published_at", "update_id").alias("_mark"))
    newer = won.join(marks, "inspection_id", "left").where(
        F.col("_mark").isNull() | (F.struct("published_at", "update_id") > F.col("_mark"))).drop("_mark")
    newer.write.parquet(f"{path}-new")
    return store.spark.read.parquet(f"{path}-new")


def record_changes(store: RangedTables, newer: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """The changes that ``newer`` events make to the stored tables."""
    keys = store.keys_of("records", newer)
    return {"records": (newer.where("change_type = 'upsert'").select(*RAW_COLUMNS), keys), "marks": (newer.select(*MARK_COLUMNS), keys)}
