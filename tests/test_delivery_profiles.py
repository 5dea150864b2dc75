"""Merged profiles of deliveries against exact figures of all records."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from sanitas import jobs
from sanitas.plans.delivery_profiles import add_deliveries, running_profiles
from sanitas.sources.tables import RAW_COLUMNS
from tests.conftest import data_dir


def check_bounds(profiles, events):
    upserts = {e.update_id: e for e in events if e.change_type == "upsert"}.values()
    months = sorted({e.month for e in upserts})
    assert sorted((p.month, p.column_name) for p in profiles) == [(m, c) for m in months for c in sorted(RAW_COLUMNS)]
    for p in profiles:
        held = [e[p.column_name] for e in upserts if e.month <= p.month]
        values = sorted(v for v in held if v is not None)
        assert (p.n_rows, p.n_nulls) == (len(held), len(held) - len(values))
        assert abs(p.n_distinct_approx - len(set(values))) <= 0.1 * len(set(values)) + 1
        if p.column_name in ("inspection_id", "latitude", "longitude") and values:
            low, high = bisect_left(values, p.median_approx) + 1, bisect_right(values, p.median_approx)
            room = 0.01 * len(values) + 1
            assert low <= high and low - room <= len(values) / 2 <= high + room
        else:
            assert p.median_approx is None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_merged_profiles_keep_their_bounds(spark, folder):
    events = spark.read.parquet(f"{data_dir(folder)}/inspection_updates.parquet").withColumn("month", F.date_format("published_at", "yyyy-MM"))
    check_bounds(jobs.profile_deliveries(spark, data_dir(folder)).collect(), events.collect())


def test_earlier_deliveries_are_not_read_again(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('sf0.01')}/inspection_updates.parquet").withColumn("month", F.date_format("published_at", "yyyy-MM"))
    months = sorted(r.month for r in events.select("month").distinct().collect())
    half = events.where(F.dayofmonth("published_at") < 15).where(F.col("month") <= months[1])
    add_deliveries(half, RAW_COLUMNS, str(tmp_path))
    # The second month has grown; what is gone from the first one by now stays counted.
    later = events.where(F.col("month") > months[0])
    profiles = running_profiles(add_deliveries(later, RAW_COLUMNS, str(tmp_path))).collect()
    check_bounds(profiles, half.where(F.col("month") == months[0]).union(later).collect())
    assert {(p.month, p.column_name, p.n_rows) for p in running_profiles(add_deliveries(later, RAW_COLUMNS, str(tmp_path))).collect()} == {
        (p.month, p.column_name, p.n_rows) for p in profiles}


def test_no_events_give_no_profile(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/inspection_updates.parquet")
    assert running_profiles(add_deliveries(events.limit(0), RAW_COLUMNS, str(tmp_path))).collect() == []
    assert running_profiles(add_deliveries(events, RAW_COLUMNS, str(tmp_path))).count() > 0
