"""Sinks, all-or-nothing publishing, CSV hand-off and landing, on small rows built here."""

from pyspark.sql import types as T

from sanitas.sources import csv as csv_io
from sanitas.sources.landing import land
from sanitas.sources.store import (create_if_absent, current_version, insert_into, overwrite, publish,
                                   read_published, table_exists)
from tests.conftest import assert_same_rows


def test_sinks_overwrite_create_and_insert(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert not table_exists(spark, path)
    assert create_if_absent(df, path)
    assert not create_if_absent(spark.createDataFrame([(9, "z")], "k int, v string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]
    insert_into(spark.createDataFrame([(2, "b")], "x long, y string"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
    overwrite(spark.createDataFrame([(3, "c")], "k int, v string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "c")]


def test_publish_switches_versions_together(spark, tmp_path):
    root = str(tmp_path / "set")
    assert current_version(spark, root) is None
    publish({"a": spark.range(2), "b": spark.range(3)}, root)
    publish({"a": spark.range(5), "b": spark.range(7)}, root, {"note": "second"})
    assert current_version(spark, root)["note"] == "second"
    assert read_published(spark, root, "a").count() == 5
    assert read_published(spark, root, "b").count() == 7


def test_csv_files_hold_a_bounded_number_of_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "FILE_RECORDS", 10)
    path = str(tmp_path / "out.csv")
    # One task writes all rows; each has a line break, so a file can't be split when it is read.
    csv_io.write_csv(spark.range(0, 35, 1, 1).selectExpr("id", "concat(id, '\n', id) AS text"), path)
    assert len(list((tmp_path / "out.csv").glob("part-*"))) == 4
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    expected = [(i, f"{i}\n{i}") for i in range(35)]
    assert_same_rows([tuple(r) for r in csv_io.read_csv_typed(spark, path, schema).collect()], expected)


def test_types_are_inferred_from_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "FILE_RECORDS", 10)
    path = str(tmp_path / "out.csv")
    csv_io.write_csv(spark.range(0, 35, 1, 1).selectExpr("id", "if(id < 34, cast(id AS string), 'x') AS mixed"), path)
    inferred = csv_io.read_csv_inferred(spark, path)
    assert len(inferred.inputFiles()) == 4
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string"] and inferred.count() == 35


def test_csv_keeps_awkward_values_and_leading_zeros(spark, tmp_path):
    # Made-up values chosen to stress quoting: commas, quotes, newlines, tabs, outer spaces.
    rows = [("00501", ' a, "b"\n\tc ', 1.5), ("60601", None, None), ("", "x", -0.25)]
    schema = T.StructType([T.StructField("zip", T.StringType()), T.StructField("text", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    path = str(tmp_path / "out.csv")
    csv_io.write_csv(spark.createDataFrame(rows, schema), path)
    back = [tuple(r) for r in csv_io.read_csv_typed(spark, path, schema).collect()]
    # An empty string may come back as null; everything else is unchanged.
    assert_same_rows(back, [("00501", ' a, "b"\n\tc ', 1.5), ("60601", None, None), (None, "x", -0.25)])
    inferred = csv_io.read_csv_inferred(spark, path, string_columns=["zip"])
    assert inferred.schema["zip"].dataType == T.StringType()
    assert inferred.schema["score"].dataType == T.DoubleType()
    assert sorted(r.zip or "" for r in inferred.collect()) == ["", "00501", "60601"]


def test_land_quarantines_rows_that_do_not_fit(spark):
    src = spark.createDataFrame([("1", "a", "1.5"), (None, "b", "2"), ("3", "c", "north")],
                                "id string, name string, lat string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("lat", T.DoubleType())])
    landed = land(src, schema, required=["id"])
    assert [tuple(r) for r in landed.rows.collect()] == [(1, "a", 1.5)]
    reasons = sorted(r.reason for r in landed.quarantine.collect())
    assert reasons == ["id is null", "lat is not double"]


def test_typed_csv_read_keeps_rows_that_do_not_fit(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    spark.createDataFrame([("1", "2.5"), ("2", "north")], "id string, lat string").write.options(
        header="true").csv(path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("lat", T.DoubleType())])
    rows = {r.id: r for r in csv_io.read_csv_typed(spark, path, schema, corrupt_column="_bad").collect()}
    assert rows[1].lat == 2.5 and rows[1]._bad is None
    assert rows[2].lat is None and "north" in rows[2]._bad
