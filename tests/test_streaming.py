"""Restart and redelivery behaviour of the streaming jobs: the feed arrives in several
files, the query is stopped and restarted on the same checkpoint, and some events are
delivered again; the results must equal the batch computations over the whole feed."""

import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sanitas.plans import staging, updates
from sanitas.sources import ranged
from sanitas.sources.ranged import RangedTables
from sanitas.sources.tables import RAW_COLUMNS
from sanitas.streaming import feed
from tests.conftest import assert_same_rows, data_dir


def _feed_parts(spark, folder):
    events = spark.read.parquet(os.path.join(data_dir(folder), "inspection_updates.parquet"))
    rows = events.orderBy("update_id").collect()
    third = len(rows) // 3
    # The last part redelivers the first events again.
    return events.schema, [rows[:third], rows[third:2 * third], rows[2 * third:] + rows[:third // 2]]


def test_ingest_survives_restart_and_redelivery(spark, tmp_path):
    schema, parts = _feed_parts(spark, "sf0.01")
    base = spark.read.parquet(os.path.join(data_dir("sf0.01"), "food_inspections.parquet")).select(*RAW_COLUMNS)
    feed_dir, state = str(tmp_path / "feed"), str(tmp_path / "state")
    location = (feed_dir, "*.parquet")
    for part in parts[:2]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed_dir)
    first = feed.ingest_updates(spark, base, location, state)
    so_far = spark.createDataFrame(parts[0] + parts[1], schema)
    assert_same_rows([tuple(r) for r in first.collect()],
                     [tuple(r) for r in updates.apply_updates(base, so_far).collect()])
    spark.createDataFrame(parts[2], schema).coalesce(1).write.mode("append").parquet(feed_dir)
    second = feed.ingest_updates(spark, base, location, state)
    everything = spark.createDataFrame(parts[0] + parts[1] + parts[2], schema)
    assert_same_rows([tuple(r) for r in second.collect()],
                     [tuple(r) for r in updates.apply_updates(base, everything).collect()])


def test_each_batch_publishes_the_merged_table(spark, tmp_path):
    schema, parts = _feed_parts(spark, "sf0.001")
    base = spark.read.parquet(os.path.join(data_dir("sf0.001"), "food_inspections.parquet")).select(*RAW_COLUMNS)
    feed_dir, state, so_far = str(tmp_path / "feed"), str(tmp_path / "state"), []
    for part in parts[:2]:
        so_far += part
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed_dir)
        feed.ingest_updates(spark, base, (feed_dir, "*.parquet"), state)
        assert_same_rows([tuple(r) for r in feed.merged_records(spark, state).read("records").collect()],
                         [tuple(r) for r in updates.apply_updates(base, spark.createDataFrame(so_far, schema)).collect()])
    assert list((tmp_path / "state" / "checkpoint" / "state").rglob("*.zip"))  # RocksDB's snapshots or change logs


def test_a_small_batch_rewrites_only_its_ranges(spark, tmp_path):
    events = spark.read.parquet(os.path.join(data_dir("sf0.01"), "inspection_updates.parquet"))
    base = spark.read.parquet(os.path.join(data_dir("sf0.01"), "food_inspections.parquet")).select(*RAW_COLUMNS)
    open_ = lambda: RangedTables(spark, f"{tmp_path}/merged", updates.STORED_KEYS, range_rows=200)
    open_().create(updates.first_tables(base, events))
    before = open_().tables["records"]
    assert len(before["ranges"]) > 5
    low = min(int(r) for r in before["ranges"])
    few = events.where(F.expr(f"inspection_id div {before['width']} = {low}"))
    for _ in range(2):  # the second time, there is nothing newer
        store = open_()
        store.replace(updates.record_changes(store, updates.news(store, few)))
        now = open_().tables["records"]["ranges"]
        assert {r for r in now if now[r] != before["ranges"].get(r)} <= {str(low)}
        assert_same_rows([tuple(r) for r in open_().read("records").collect()], [tuple(r) for r in updates.apply_updates(base, few).collect()])
    assert spark.read.json(f"{tmp_path}/merged/_log/*").count() == 2
    # Older events that arrive late don't undo newer ones.
    store = open_()
    store.replace(updates.record_changes(store, updates.news(store, events)))
    assert_same_rows([tuple(r) for r in open_().read("records").collect()], [tuple(r) for r in updates.apply_updates(base, events).collect()])


def test_rows_that_stay_in_a_range_are_not_shuffled(spark, tmp_path, monkeypatch):
    store = RangedTables(spark, str(tmp_path), {"names": "id"})
    store.create({"names": spark.range(5).selectExpr("id", "'old' AS name")})

    def files_after(changed):
        new = spark.createDataFrame([(changed, "new")], "id long, name string")
        store.replace({"names": (new, new.selectExpr("id AS key"))})
        return len(store.read("names").inputFiles())

    assert files_after(1) == 2  # the rows that stayed, and the new one
    monkeypatch.setattr(ranged, "RANGE_FILES", 1)
    assert files_after(2) == 1  # put together again
    monkeypatch.setattr(ranged, "RANGE_FILES", 64)
    monkeypatch.setattr(ranged, "SENT_KEYS", 0)
    assert files_after(3) == 1
    assert sorted(map(tuple, store.read("names").collect())) == [(0, "old"), (1, "new"), (2, "new"), (3, "new"), (4, "old")]


def test_open_failures_follow_corrections_deletions_and_late_events(spark, tmp_path):
    # Made-up records: (inspection, license, day of January 2020, result).
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "food_inspections.parquet")).select(*RAW_COLUMNS).schema
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "inspection_updates.parquet")).schema

    def record(inspection_id, license_no, day, results):
        values = {"inspection_id": inspection_id, "license_no": license_no, "inspection_date": day and f"01/{day:02}/2020", "results": results}
        return tuple(values.get(c) for c in RAW_COLUMNS)

    base = spark.createDataFrame([record(1, "10", 1, "Pass"), record(2, "10", 2, "Fail"), record(2, "10", 2, "Fail"), record(3, "10", 3, "Fail"),
                                  record(4, "20", 1, "Fail"), record(5, "20", 1, "Pass"), record(6, "0", 5, "Fail"), record(7, "30", None, "Fail"),
                                  record(8, "10", 9, "No Entry")], raw)
    batches = [
        ([], {(10, 2, 3, 2), (20, 1, 1, 1)}),
        # The pass before the series becomes a failure; another license takes over an inspection.
        ([(5, "upsert", 1, "10", 1, "Fail"), (6, "upsert", 4, "30", 4, "Fail")], {(10, 1, 3, 3), (30, 4, 4, 1)}),
        # Late: both inspections have newer events. A deletion ends a series earlier.
        ([(1, "upsert", 1, "10", 1, "Pass"), (2, "delete", 4, None, None, None), (7, "delete", 3, None, None, None)], {(10, 1, 2, 2), (30, 4, 4, 1)}),
        ([(8, "upsert", 9, "10", 7, "Pass w/ Conditions"), (5, "upsert", 1, "10", 1, "Fail")], {(30, 4, 4, 1)}),
    ]
    feed_dir = str(tmp_path / "feed")
    for batch, expected in batches:
        rows = [(n, datetime(2020, 2, n), kind, *record(*rest)) for n, kind, *rest in batch]
        spark.createDataFrame(rows, events).coalesce(1).write.mode("append").parquet(feed_dir)
        out = feed.follow_open_failures(spark, base, (feed_dir, "*.parquet"), str(tmp_path / "state")).collect()
        assert {(r.license_no, r.failing_since.day, r.last_failed.day, r.n_visits) for r in out} == expected


def test_unnest_stream_emits_each_event_once_across_restarts(spark, tmp_path):
    schema, parts = _feed_parts(spark, "odd")
    feed_dir, state = str(tmp_path / "feed"), str(tmp_path / "state")
    location = (feed_dir, "*.parquet")
    spark.createDataFrame(parts[0], schema).coalesce(1).write.mode("append").parquet(feed_dir)
    feed.unnest_feed(spark, location, state)
    for part in parts[1:]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed_dir)
    out = feed.unnest_feed(spark, location, state)
    events = spark.createDataFrame(parts[0] + parts[1] + parts[2], schema).dropDuplicates(["update_id"])
    expected = staging.unnest_violations(events.where(F.col("change_type") == "upsert"),
                                         extra=["update_id", "published_at"]).entries
    cols = ["update_id", "inspection_id", "entry_no", "violation_id", "violation_title", "violation_comments"]
    assert_same_rows([tuple(r) for r in out.select(*cols).collect()],
                     [tuple(r) for r in expected.select(*cols).collect()])


@pytest.mark.parametrize("job", [feed.stream_ingest_updates, feed.stream_unnest_violations, feed.stream_feed_activity, feed.stream_open_failures])
def test_rewritten_single_file_is_read_again(spark, tmp_path, job):
    events = pq.read_table(os.path.join(data_dir("sf0.001"), "inspection_updates.parquet"))
    half = events.num_rows // 2
    for folder in ("rewritten", "new"):
        os.mkdir(tmp_path / folder)
        shutil.copyfile(os.path.join(data_dir("sf0.001"), "food_inspections.parquet"), tmp_path / folder / "food_inspections.parquet")
    pq.write_table(events.slice(0, half), tmp_path / "rewritten" / "inspection_updates.parquet")
    before = [tuple(r) for r in job(spark, str(tmp_path / "rewritten")).collect()]
    for folder in ("rewritten", "new"):
        pq.write_table(events.slice(half), tmp_path / folder / "inspection_updates.parquet")
    after = [tuple(r) for r in job(spark, str(tmp_path / "rewritten")).collect()]
    assert_same_rows(after, [tuple(r) for r in job(spark, str(tmp_path / "new")).collect()])
    assert sorted(map(str, after)) != sorted(map(str, before))
