"""The lenient tables kept up to date against tables built anew."""

import pytest
from pyspark.sql import functions as F

from sanitas import jobs
from sanitas.plans import lenient, refresh, updates
from tests.conftest import assert_same_rows, data_dir


def rebuilt(spark, folder, records):
    inputs = jobs.Inputs(spark, data_dir(folder))
    inputs.raw = records
    return inputs.lenient


def assert_equal_tables(store, expected):
    now = refresh.published(store)
    for name, table in vars(expected).items():
        columns = table.columns
        assert_same_rows([tuple(r) for r in getattr(now, name).select(columns).collect()], [tuple(r) for r in table.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_tables_equal_a_rebuild(spark, tmp_path, folder):
    t = jobs.Inputs(spark, data_dir(folder))
    events = t.table("inspection_updates")
    store = refresh.stored_tables(spark, str(tmp_path), range_rows=500)
    refresh.build(store, t.raw, events, t.rules, t.points)
    first = rebuilt(spark, folder, t.raw)
    assert_equal_tables(store, first)
    # The feed comes in two parts, the later events first.
    middle = events.agg(F.percentile_approx("update_id", 0.5)).first()[0]
    refresh.apply(store, events.where(F.col("update_id") > middle), t.rules, t.points)
    changes = refresh.apply(refresh.stored_tables(spark, str(tmp_path)), events, t.rules, t.points).collect()
    last = rebuilt(spark, folder, updates.apply_updates(t.raw, events))
    store = refresh.stored_tables(spark, str(tmp_path))
    assert_equal_tables(store, last)
    assert {r.table_name: r.n_after for r in changes} == {k: v.count() for k, v in vars(last).items()}
    again = refresh.apply(store, events, t.rules, t.points).collect()
    assert all(r.n_removed == r.n_added == 0 and r.n_before == r.n_after for r in again) and len(again) == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reported_changes_are_those_between_two_builds(spark, folder):
    t = jobs.Inputs(spark, data_dir(folder))
    merged = updates.apply_updates(t.raw, t.table("inspection_updates"))
    expected = lenient.table_changes(t.lenient, rebuilt(spark, folder, merged))
    assert_same_rows([tuple(r) for r in jobs.refresh_lenient_tables(spark, data_dir(folder)).select(expected.columns).collect()],
                     [tuple(r) for r in expected.collect()])


def test_a_name_that_passes_a_gate_is_edited_on_all_records(spark, tmp_path):
    # Made up for the test: the sixth record of a name opens the gate of its rule.
    t = jobs.Inputs(spark, data_dir("sf0.001"))
    some = t.raw.where("dba_name IS NOT NULL AND address IS NOT NULL AND license_no <> '0'").limit(11)
    rows = some.withColumns({"dba_name": F.when(F.col("inspection_id") % 2 == 0, "ACME").otherwise("ACME INC"), "inspection_id": F.monotonically_increasing_id()})
    rows = spark.createDataFrame(rows.withColumn("dba_name", F.when(F.col("inspection_id") < 5, "ACME").otherwise("OTHER")).collect(), t.raw.schema)
    rules = spark.createDataFrame([(1, 1, "dba_name", "ACME", "ACME LTD", "dba_name", 6, 100)],
                                  "rule_id long, step_no int, column_name string, from_value string, to_value string, gate_column string, gate_min long, gate_max long")
    event = rows.where("inspection_id = 7").withColumn("dba_name", F.lit("ACME")).select(
        F.lit(1).cast("long").alias("update_id"), F.current_timestamp().alias("published_at"), F.lit("upsert").alias("change_type"), "*")
    store = refresh.stored_tables(spark, str(tmp_path))
    refresh.build(store, rows, event, rules, t.points)
    names = lambda: sorted(r.dba_name for r in store.read("staged").collect())
    assert names() == ["ACME"] * 5 + ["OTHER"] * 6
    refresh.apply(store, event, rules, t.points)
    assert names() == ["ACME LTD"] * 6 + ["OTHER"] * 5


def test_citations_are_stored_once_and_give_the_titles_to_remove(spark, tmp_path):
    # Made up for the test: a code with a title and one without, each cited by two inspections.
    t = jobs.Inputs(spark, data_dir("sf0.001"))
    some = [r.asDict() for r in t.raw.limit(3).collect()]
    packed = ["1. CLEAN HANDS - Comments: a | 2. - Comments: b", "1. CLEAN HANDS - Comments: a | 1. CLEAN HANDS - Comments: a", "2. - Comments: c"]
    rows = spark.createDataFrame([r | {"inspection_id": i, "violations": v} for i, (r, v) in enumerate(zip(some, packed))], t.raw.schema)
    delete = lambda i: rows.where(F.col("inspection_id") == i).select(
        F.lit(i + 1).cast("long").alias("update_id"), F.current_timestamp().alias("published_at"), F.lit("delete").alias("change_type"), "*")
    store = refresh.stored_tables(spark, str(tmp_path))
    refresh.build(store, rows, delete(0), t.rules, t.points)
    assert "violations" not in store.read("records").columns
    titles = lambda: sorted((r.violation_id, r.violation_title, r.n) for r in store.read("violations").collect())
    assert titles() == [(1, "CLEAN HANDS", 3), (2, None, 2)]
    refresh.apply(store, delete(1), t.rules, t.points)
    assert titles() == [(1, "CLEAN HANDS", 1), (2, None, 2)]
    refresh.apply(store, delete(2), t.rules, t.points)
    assert titles() == [(1, "CLEAN HANDS", 1), (2, None, 1)]
