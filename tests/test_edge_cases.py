"""Cases in which a plausible shortcut gives a wrong result."""

import math
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sanitas import jobs
from sanitas.functions.parse import license_number
from sanitas.functions.text import _fingerprint
from sanitas.operators.edits import apply_edit_rules
from sanitas.operators.geo import nearest_within
from sanitas.operators.ordered import fill_down, previous_row, rows_before
from sanitas.operators.profile import profile_histogram
from sanitas.operators.recipe import replay
from sanitas.plans import lenient, staging
from sanitas.plans.businesses import link_businesses
from sanitas.sources.deliveries import land_delivery, landed_records
from sanitas.streaming import feed
from tests.conftest import data_dir


def test_ordered_operators_on_many_partitions(spark):
    n = 300_000
    rows = spark.range(0, n, 1, 40).select((F.col("id") * 7919 % n).alias("k"), F.rand(3).alias("extra"))
    counted = rows_before(rows, ["k"], name="before").select("k", "before")
    assert counted.where("before <> k").count() == 0
    assert previous_row(rows, ["k"], ["k"]).select("k", "prev_k").where("prev_k IS DISTINCT FROM nullif(k, 0) - 1").count() == 0
    filled = fill_down(rows.withColumn("v", F.expr("CASE WHEN k % 10 = 0 THEN k END")), "v", ["k"]).select("k", "v")
    assert filled.where("v IS DISTINCT FROM k - k % 10").count() == 0


def test_rules_for_one_value_with_different_gates(spark):
    rows = spark.createDataFrame([("A", "x")] + [("A", "y")] * 3 + [("A", "z")] * 9, "city string, zip string")
    rules = spark.createDataFrame([(1, 1, "city", "A", "few", "zip", 0, 2), (2, 1, "city", "A", "some", "zip", 2, 9), (3, 1, "city", "A", "late", "zip", 2, 5)],
                                  "rule_id long, step_no int, column_name string, from_value string, to_value string, gate_column string, gate_min long, gate_max long")
    got = apply_edit_rules(rules=rules, df=rows, trace="hits")
    assert {(r.zip, r.city) for r in got.collect()} == {("x", "few"), ("y", "some"), ("z", "A")}
    assert {(r.zip, tuple(map(tuple, r.hits))) for r in got.where("zip = 'y'").collect()} == {("y", ((1, False), (2, True)))}


def test_numbers_with_a_trailing_line_feed_are_no_numbers(spark):
    got = spark.createDataFrame([("123\n",), ("123",)], "t string").select(license_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in got] == [None, 123]


def test_no_citation_at_all(spark, tmp_path):
    packed = spark.createDataFrame([(1, None)], "inspection_id long, violations string")
    out = staging.write_unnested(packed, f"{tmp_path}/none")
    assert out.entries.count() == 0 == out.rejects.count()


def test_values_on_the_edge_of_a_bin(spark):
    values = [k * 0.1 for k in range(11)] + [0.3, 0.6, 0.7]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for r in profile_histogram(table, ["v"]).collect():
        assert r.n_values == sum(r.lower <= v < r.upper or r.bin == 9 and v == 1.0 for v in values)


def test_nearest_points_across_longitude_180(spark):
    rng = random.Random(4)
    near = lambda: ((180 + rng.uniform(-0.002, 0.002)) + 180) % 360 - 180
    points = [(i, rng.uniform(60, 60.002), near()) for i in range(60)]
    probes = [(rng.uniform(60, 60.002), near()) for _ in range(60)]
    def metres(a, b, c, d):
        p, q = math.radians(a), math.radians(c)
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6_371_008.8 * math.asin(math.sqrt(h))
    found = nearest_within(spark.createDataFrame(probes, "latitude double, longitude double"),
                           spark.createDataFrame(points, "point_id long, latitude double, longitude double"), 40.0)
    for r in found.collect():
        best = min((metres(r.latitude, r.longitude, a, b), i) for i, a, b in points)
        assert r.point_id == (best[1] if best[0] <= 40 else None)


def test_a_new_export_at_the_same_place_is_run_anew(spark, tmp_path):
    for name in ("food_inspections", "inspection_updates", "edit_rules", "address_points"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = lambda: {r.table_name: r.n_rows for r in jobs.run_end_to_end(spark, str(tmp_path)).collect()}
    first = rows()
    assert rows() == first
    kept = spark.read.parquet(f"{data_dir('sf0.001')}/food_inspections.parquet").limit(100)
    kept.toPandas().to_parquet(tmp_path / "food_inspections.parquet")
    spark.catalog.clearCache()
    assert rows() != first


@pytest.mark.parametrize("job", [feed.stream_feed_activity, feed.stream_ingest_updates])
def test_a_feed_stored_as_a_folder_resumes(spark, tmp_path, job):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/inspection_updates.parquet").orderBy("update_id")
    shutil.copyfile(f"{data_dir('sf0.001')}/food_inspections.parquet", tmp_path / "food_inspections.parquet")
    path = f"{tmp_path}/inspection_updates.parquet"
    half = events.agg(F.percentile_approx("update_id", 0.5)).first()[0]
    events.where(F.col("update_id") <= half).write.parquet(path)
    job(spark, str(tmp_path)).collect()
    events.where(F.col("update_id") > half).write.mode("append").parquet(path)
    whole = job(spark, data_dir("sf0.001")).collect()
    assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, whole))


def test_linked_businesses_match_a_search_over_all_pairs(spark):
    # Made up for the test: few names and places, so that links chain.
    random.seed(5)
    names = ["Corner Café", "CORNER CAFE", "Deli, Inc.", "inc deli", "Grill", "!!", None]
    rows = [(random.choice([*range(1, 40), None]), random.choice(names), random.choice(names),
             random.choice(["1 MAIN ST", " 1  Main st", "2 OAK AVE", "3 ELM ST", None]), random.choice(["60601", "60602", "60603", None]))
            for _ in range(70)]
    got = link_businesses(spark.createDataFrame(rows, "license_no long, dba_name string, aka_name string, address string, zip string"))

    def keys(row):
        _, dba, aka, address, code = row
        prints = {_fingerprint(n) for n in (dba, aka)} - {None, ""}
        return {(" ".join(address.upper().split()), code, p) for p in prints} if address and code else set()
    business = {r[0]: r[0] for r in rows if r[0]}
    for _ in business:
        for a in rows:
            for b in rows:
                if a[0] and b[0] and keys(a) & keys(b):
                    business[a[0]] = business[b[0]] = min(business[a[0]], business[b[0]])
    sizes = Counter(business.values())
    assert len(sizes) < len(business)
    assert {tuple(r) for r in got.collect()} == {(k, v, sizes[v]) for k, v in business.items()}


def test_deliveries_land_once_and_quarantine_damaged_records(spark, tmp_path):
    # Made up for the test, with damaged records.
    text = 'id,license_no,note\n1,00123.0," a ""b""\nc, "\nx,5,d\n3,7\n4,1.05,\n,8,e\n5,6,f,g\n'
    (tmp_path / "new.csv").write_text(text)
    schema = StructType.fromDDL("id long, license_no string, note string")
    for _ in range(2):
        done = land_delivery(spark, f"{tmp_path}/new.csv", 3, schema, ["id"], f"{tmp_path}/tables")
        assert (done.read, done.landed, done.quarantined) == (6, 2, 4)
    assert {tuple(r) for r in landed_records(spark, f"{tmp_path}/tables", schema).collect()} == {
        (3, 1, "00123", ' a "b"\nc, '), (3, 4, "1.05", None)}
    reasons = [r.reason for r in spark.read.parquet(f"{tmp_path}/tables/quarantine").collect()]
    assert sorted(reasons) == ["id is not bigint", "id is null", "wrong number of fields", "wrong number of fields"]


def test_changes_between_tables_count_repeated_rows(spark):
    def tables(rows):
        return lenient.Repaired(*[spark.createDataFrame(rows, "index long, v string")] * 5)
    got = lenient.table_changes(tables([(0, "a"), (1, "a"), (2, "a"), (3, None)]), tables([(7, "a"), (8, None), (9, "b")])).collect()
    assert len(got) == 5 and {tuple(r)[1:] for r in got} == {(4, 2, 1, 3)}


def test_recipe_steps_select_by_pattern_values_and_blanks(spark):
    rows = spark.createDataFrame([("Ab",), ("",), (None,), ("zz",)], "v string")
    out, log = replay(rows, [{"column": "v", "change": "set_to", "argument": "none", "where": {"blank": True}},
                             {"column": "v", "change": "to_null", "where": {"pattern": "^a"}},
                             {"column": "v", "change": "to_upper_case", "where": {"values": ["zz"]}}])
    assert [r.v for r in out.collect()] == [None, "none", "none", "ZZ"]
    assert [tuple(r) for r in log.collect()] == [(1, "v", 2, 0, 4), (2, "v", 1, 1, 3), (3, "v", 1, 0, 3)]
