"""Comparing two exports: the differences, and the change feed made of them."""

from datetime import datetime, timezone

import pytest

from sanitas.plans import exports, updates
from sanitas.sources.tables import RAW_COLUMNS, RAW_SCHEMA, read_raw, read_table
from tests.conftest import assert_same_rows, data_dir

NOW = datetime(2024, 1, 2, tzinfo=timezone.utc)


def records(spark, *rows):
    """Made-up records: an id, and the columns that aren't null."""
    return spark.createDataFrame([tuple({"inspection_id": i, **values}.get(c) for c in RAW_COLUMNS) for i, values in rows], RAW_SCHEMA)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_each_kind_of_difference(spark):
    old = records(spark, (1, {"city": "CHICAGO"}), (1, {"city": "CHICAGO"}), (2, {"city": "A"}), (3, {"zip": "1", "latitude": 1.5}),
                  (4, {"city": "A", "zip": "1"}), (4, {"city": "B", "zip": "2"}), (5, {"dba_name": "x"}), (7, {"aka_name": "same"}))
    new = records(spark, (1, {"city": "CHICAGO"}), (3, {"zip": None, "latitude": 2.5}), (4, {"city": "A", "zip": "2"}),
                  (4, {"city": "B", "zip": "1"}), (5, {"aka_name": "x"}), (6, {}), (7, {"aka_name": "same "}))
    assert_same_rows(rows_of(exports.differences(old, new)), [
        (2, "removed", None), (3, "changed", "zip,latitude"), (4, "changed", ""), (5, "changed", "dba_name,aka_name"),
        (6, "added", None), (7, "changed", "aka_name")])


def test_equal_exports_have_no_differences(spark):
    old = read_raw(spark, data_dir("odd"))
    assert exports.differences(old, old.union(old.limit(9)).orderBy("city")).isEmpty()
    assert exports.differences(old.limit(0), old.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_feed_gives_the_new_export_in_both_directions(spark, folder):
    old = read_raw(spark, data_dir(folder))
    new = updates.apply_updates(old, read_table(spark, data_dir(folder), "inspection_updates"))
    forth, back = exports.differences(old, new), exports.differences(new, old)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert_same_rows(rows_of(forth), [(i, swapped[change], columns) for i, change, columns in rows_of(back)])
    for before, after, changes in [(old, new, forth), (new, old, back)]:
        events = exports.change_events(after, changes, NOW, last_update_id=100)
        assert_same_rows(rows_of(exports.apply_events(before, events).distinct()), rows_of(after.distinct()))
        assert sorted(r.update_id for r in events.collect()) == list(range(101, 101 + events.count()))
    # Each inspection has one record after a merge, so the publisher's rule gives the same.
    events = exports.change_events(new, forth, NOW)
    assert_same_rows(rows_of(updates.apply_updates(old, events).distinct()), rows_of(new.distinct()))
