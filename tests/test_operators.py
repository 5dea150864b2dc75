"""Unit tests of the generic operators on small rows built here, including odd rows
(nulls, empty strings, repeated rows and repeated keys), and brute-force comparisons."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sanitas.functions.geo import EARTH_RADIUS_M
from sanitas.functions.parse import US_DATE_SHAPE, license_number, us_or_iso_date
from sanitas.operators.edits import apply_edit_rules
from sanitas.operators.geo import nearest_within
from sanitas.operators.integrity import dependency_conflicts, orphans, orphans_of_all
from sanitas.operators.ordered import fill_down, first_per_key, previous_row, rank_index, rows_before
from sanitas.operators.profile import profile_boxplot, profile_histogram, profile_skew
from sanitas.operators.relational import consistent_entities
from sanitas.plans.history import HISTORY_COLUMNS, comparison_key, licensee_history
from tests.conftest import assert_same_rows

RULE_SCHEMA = ("rule_id long, step_no int, column_name string, from_value string, to_value string, "
               "gate_column string, gate_min long, gate_max long")


def test_license_and_date_parsing(spark):
    df = spark.createDataFrame([("0", "8/5/2010"), ("00", "02/31/2010"), ("10", "2010-08-05"),
                                ("x", " 8/5/2010"), (None, None), ("-3", "13/01/2010")], "lic string, d string")
    rows = df.select(license_number(F.col("lic")).alias("n"), us_or_iso_date(F.col("d")).alias("d"),
                     F.col("d").rlike(US_DATE_SHAPE).alias("shape")).collect()
    assert [r.n for r in rows] == [None, 0, 10, None, None, -3]
    assert [r.d for r in rows] == [dt.date(2010, 8, 5), None, dt.date(2010, 8, 5), None, None, None]
    assert [r.shape for r in rows] == [True, True, False, False, None, False]


def test_edit_steps_are_simultaneous_within_and_sequential_between(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "city string")
    one_step = spark.createDataFrame([(1, 1, "city", "A", "B", None, None, None),
                                      (2, 1, "city", "B", "C", None, None, None)], RULE_SCHEMA)
    two_steps = spark.createDataFrame([(1, 1, "city", "A", "B", None, None, None),
                                       (2, 2, "city", "B", "C", None, None, None)], RULE_SCHEMA)
    assert sorted(r.city or "" for r in apply_edit_rules(df, one_step).collect()) == ["", "B", "C"]
    assert sorted(r.city or "" for r in apply_edit_rules(df, two_steps).collect()) == ["", "C", "C"]


def test_frequency_gate_is_recounted_after_the_gate_column_changes(spark):
    # Names x (2 rows) and y (1 row); band [2, 3). Step 1 merges y into x, lifting x to 3
    # rows, so the step-2 rule on x no longer passes the gate; aka follows the dba counts.
    rows = [("x", "k1"), ("x", "k2"), ("y", "k3"), ("z", "k4"), ("z", "k4")]
    df = spark.createDataFrame(rows, "dba string, aka string")
    rules = spark.createDataFrame([
        (1, 1, "dba", "y", "x", None, None, None),
        (2, 2, "dba", "x", "X", "dba", 2, 3),
        (3, 2, "aka", "k4", "K4", "dba", 2, 3),
        (4, 3, "aka", "k1", "K1", "dba", 3, 4),
    ], RULE_SCHEMA)
    out = sorted((r.dba, r.aka) for r in apply_edit_rules(df, rules).collect())
    assert out == [("x", "K1"), ("x", "k2"), ("x", "k3"), ("z", "K4"), ("z", "K4")]


def _edit_brute_force(rows, rules, cols):
    """Apply the rules row by row in plain Python, counting the gate column each step."""
    table = [dict(zip(cols, r)) for r in rows]
    for step in sorted({r[1] for r in rules}):
        step_rules = [r for r in rules if r[1] == step]
        counts = {}
        for g in {r[5] for r in step_rules if r[5]}:
            counts[g] = {}
            for row in table:
                counts[g][row[g]] = counts[g].get(row[g], 0) + 1
        new_table = []
        for row in table:
            new = dict(row)
            for _, _, col, frm, to, gcol, lo, hi in step_rules:
                if row[col] == frm:
                    if gcol is None or (lo <= counts[gcol][row[gcol]] < hi):
                        new[col] = to
            new_table.append(new)
        table = new_table
    return [tuple(r[c] for c in cols) for r in table]


def test_edit_rules_match_brute_force_on_random_rows(spark):
    rnd = random.Random(7)
    names = ["a", "b", "c", "d", None]
    rows = [(rnd.choice(names), rnd.choice(names)) for _ in range(200)]
    rules, rid = [], 0
    for step in range(1, 5):
        for col in ("p", "q"):
            used = set()
            for _ in range(2):
                frm = rnd.choice(["a", "b", "c", "d"])
                if frm in used:
                    continue
                used.add(frm)
                rid += 1
                gated = rnd.random() < 0.6
                rules.append((rid, step, col, frm, rnd.choice(["a", "b", "c", "d"]),
                              "p" if gated else None, 20 if gated else None, 60 if gated else None))
    df = spark.createDataFrame(rows, "p string, q string")
    got = [tuple(r) for r in apply_edit_rules(df, spark.createDataFrame(rules, RULE_SCHEMA)).collect()]
    assert_same_rows(got, _edit_brute_force(rows, rules, ["p", "q"]))


def test_fill_down_across_ranges(spark):
    rows = [(i, v) for i, v in enumerate([None, "a", None, None, "b", None, None, None, None, "c", None])]
    df = spark.createDataFrame(rows, "o int, v string")
    got = [r.f for r in fill_down(df, "v", ["o"], out="f", n_parts=4).orderBy("o").collect()]
    assert got == [None, "a", "a", "a", "b", "b", "b", "b", "b", "c", "c"]
    # Repeated keys: copies of one row, and a tie of a null with a value (the value first).
    rows = [(1, "a")] * 5 + [(2, None)] * 4 + [(3, None), (3, "z"), (4, None)]
    df = spark.createDataFrame(rows, "o int, v string")
    got = sorted((r.o, r.f) for r in fill_down(df, "v", ["o"], out="f", n_parts=3).collect())
    assert got == sorted([(1, "a")] * 5 + [(2, "a")] * 4 + [(3, "z"), (3, "z"), (4, "z")])


def test_rows_before_and_rank_index_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), rnd.choice(["x", "y", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "a int, b string")
    key = lambda r: (r[0], r[1] is None, r[1] or "")
    got = [((r["a"], r["b"]), r["index"]) for r in rank_index(df, ["a", "b"], n_parts=5).collect()]
    got = sorted(got, key=lambda x: (key(x[0]), x[1]))
    expected = sorted((((a, b), sum(1 for o in rows if key(o) < key((a, b)))) for a, b in rows),
                      key=lambda x: (key(x[0]), x[1]))
    assert got == expected
    distinct = spark.createDataFrame(sorted(set(rows), key=key), "a int, b string")
    before = {(r.a, r.b): r._before for r in rows_before(distinct, ["a", "b"], n_parts=3).collect()}
    ordered = sorted(set(rows), key=key)
    assert all(before[k] == i for i, k in enumerate(ordered))


def test_first_per_key_keeps_first_row_nulls_last(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", None, "nothing"), ("b", 5, "five"),
                                (None, 1, "null key"), (None, 0, "null key first")], "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"a": "early", "b": "five", None: "null key first"}


def test_consistent_entities_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None, "s"), (1, None, "s"), (2, None, "s"), (2, "X", "s"), (3, "Y", "s")],
                               "k int, aka string, st string")
    got = sorted((r.k, r.aka) for r in consistent_entities(df, "k", ["aka", "st"]).collect())
    assert got == [(1, None), (3, "Y")]


def _pairs_brute_force(rows, nkeys):
    out = {}
    for i, r in enumerate(rows):
        for j, s in enumerate(rows):
            if i == j or r[:nkeys] != s[:nkeys] or any(k is None for k in r[:nkeys]):
                continue
            if any(a is not None and b is not None and a != b for a, b in zip(r[nkeys:], s[nkeys:])):
                out[r] = out.get(r, 0) + 1
    return out


def test_dependency_conflicts_look_only_at_keys_with_several_variants(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("sanitas.operators.integrity.cut_lineage", lambda df, _: stored.append(df) or df)
    df = spark.createDataFrame([(k, "a", None) for k in range(50)] + [(1, None, "b"), (2, "c", "b")], "k long, u string, v string")
    got = {(r.k, r.u, r.v, r.n_pairs) for r in dependency_conflicts(df, ["k"], ["u", "v"]).collect()}
    assert got == {(2, "a", None, 1), (2, "c", "b", 1)}
    assert sorted(r.k for r in stored[0].collect()) == [1, 1, 2, 2]


def test_dependency_conflicts_examples_and_brute_force(spark):
    small = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, None)], "k int, v string")
    assert sorted((r.k, r.v, r.n_pairs) for r in dependency_conflicts(small, ["k"], ["v"]).collect()) == \
        [(1, "a", 2), (1, "b", 2)]
    rnd = random.Random(11)
    rows = [(rnd.choice([1, 2, 3, None]), rnd.choice(["a", "b", None]), rnd.choice(["x", None]),
             rnd.choice(["p", "q", "r", None])) for _ in range(120)]
    df = spark.createDataFrame(rows, "k int, u string, v string, w string")
    got = {(r.k, r.u, r.v, r.w): r.n_pairs for r in dependency_conflicts(df, ["k"], ["u", "v", "w"]).collect()}
    assert got == _pairs_brute_force(rows, 1)


def test_orphans_null_reference_and_both_parents(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (None, 10), (3, None)], "a int, b int")
    pa = spark.createDataFrame([(1,), (3,)], "a int")
    pb = spark.createDataFrame([(10,)], "b int")
    assert sorted(str(r.a) for r in orphans(child, pa, ["a"]).collect()) == ["2", "None"]
    both = orphans_of_all(child, [(pa, ["a"], ["a"]), (pb, ["b"], ["b"])])
    assert [(r.a, r.b) for r in both.collect()] == [(2, 99)]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


@pytest.mark.parametrize("radius", [5.0, 300.0])
def test_nearest_within_matches_brute_force(spark, radius):
    rnd = random.Random(5)
    points = [(i, 41.9 + rnd.random() * 0.01, -87.7 + rnd.random() * 0.01) for i in range(300)]
    probes = [(lat + rnd.uniform(-1, 1) * 0.00005, lon + rnd.uniform(-1, 1) * 0.00005) for _, lat, lon in points[:80]]
    probes += [(41.9 + rnd.random() * 0.01, -87.7 + rnd.random() * 0.01) for _ in range(40)]
    probes += [(89.99995, 10.0), (None, 1.0)]
    points += [(1000, 89.99996, -170.0)]
    pdf = spark.createDataFrame(points, "point_id long, latitude double, longitude double")
    qdf = spark.createDataFrame(probes, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r.point_id for r in nearest_within(qdf, pdf, radius).collect()}
    for lat, lon in set(p for p in probes if p[0] is not None):
        best = min(((_haversine(lat, lon, plat, plon), pid) for pid, plat, plon in points), default=None)
        expected = best[1] if best and best[0] <= radius else None
        assert got[(lat, lon)] == expected


def test_profile_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    skew = profile_skew(df, ["x"]).first()
    assert skew.n == 4 and abs(skew.skewness - 1.7636) < 1e-3
    box = profile_boxplot(df, ["x"]).first()
    assert (box.q1, box.median, box.q3, box.n_outliers) == (1.75, 2.5, 4.75, 1)
    assert (box.whisker_low, box.whisker_high) == (1.0, 3.0)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert profile_skew(const, ["x"]).first().skewness is None
    hist = profile_histogram(const, ["x"]).orderBy("bin").collect()
    assert len(hist) == 10 and sum(h.n_values for h in hist) == 2 and hist[5].n_values == 2
    hist = profile_histogram(df, ["x"]).orderBy("bin").collect()
    assert [h.n_values for h in hist] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]


def test_exact_quantiles_match_python(spark):
    rnd = random.Random(2)
    values = [float(rnd.randint(0, 50)) for _ in range(333)]
    df = spark.createDataFrame([(v, v * 2) for v in values], "a double, b double")
    got = {r.column_name: r for r in profile_boxplot(df, ["a", "b"]).collect()}
    s = sorted(values)

    def q(p):
        pos = p * (len(s) - 1)
        lo = math.floor(pos)
        return s[lo] + (pos - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])
    for p, field in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        assert abs(getattr(got["a"], field) - q(p)) < 1e-9
        assert abs(getattr(got["b"], field) - 2 * q(p)) < 1e-9


def test_reshape_steps_and_recipe(spark):
    from sanitas.operators.reshape import remove_rows, split_to_columns, split_to_rows, transform_cells
    df = spark.createDataFrame([(1, "a | b|c"), (2, None), (3, "x.y.z")], "k int, v string")
    rows = split_to_rows(df, "v", "|", position="n").collect()
    assert sorted((r.k, r.n, r.v) for r in rows if r.k == 1) == [(1, 1, "a "), (1, 2, " b"), (1, 3, "c")]
    assert [(r.k, r.v) for r in rows if r.k == 2] == [(2, None)]
    cols = split_to_columns(df.where("k = 3"), "v", ".", ["head", "tail"]).first()
    assert (cols.head, cols.tail) == ("x", "y.z")
    changed = remove_rows(transform_cells(df, "v", F.upper, F.col("k") > 1), F.col("v").isNull())
    assert sorted((r.k, r.v) for r in changed.collect()) == [(1, "a | b|c"), (3, "X.Y.Z")]


def test_child_counts_and_constraint_enforcers(spark):
    from sanitas.operators.integrity import enforce_primary_key, foreign_key_violations, not_null_violations
    from sanitas.operators.relational import count_children, distinct_counted
    parent = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    child = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "w"), (9, "v")], "k int, v string")
    assert sorted((r.k, r.n) for r in count_children(parent, child, "k", "n").collect()) == [(1, 2), (2, 0), (3, 1)]
    assert sorted((r.v, r.n_rows) for r in distinct_counted(child, ["v"]).collect())[:2] == [("v", 1), ("w", 1)]
    check = enforce_primary_key(child, ["k"])
    assert (check.n_null_key_rows, check.n_duplicate_keys, check.ok) == (1, 1, False)
    # A reference with a null part is exempt from the foreign-key check; 9 has no parent.
    assert [r.k for r in foreign_key_violations(child, parent, ["k"]).collect()] == [9]
    assert not_null_violations(child, ["k", "v"]).first().asDict() == {"k": 1, "v": 0}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_previous_row_matches_a_sorted_scan(spark, parts):
    rng = random.Random(11)
    rows = [(k, i, rng.choice(["a", "b", None])) for k in [1, 2, None] for i in range(rng.randint(0, 9))]
    rows.append((3, None, "z"))
    df = spark.createDataFrame(rows, "k long, i long, v string")
    out = previous_row(df, ["k", "i"], ["k", "v"], n_parts=parts).collect()
    # Ascending with nulls last, as the operator orders rows.
    ordered = sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r[:2]))
    expected = [(r[0], r[1], r[2], p[0] if p else None, p[2] if p else None)
                for r, p in zip(ordered, [None] + ordered[:-1])]
    assert_same_rows([tuple(r) for r in out], expected)


def _history_brute_force(records):
    def key(v):
        return " ".join(v.split()).upper() if v is not None else None
    order = sorted(set(records), key=lambda r: tuple((x is None, x if x is not None else "") if isinstance(x, str) or x is None
                                                      else (False, x) for x in r))
    out, prev, period = [], None, 0
    for r in order:
        lic, day, iid, name, addr, risk = r
        if prev is None or prev[0] != lic:
            change, period = "first", 0
        else:
            diffs = [c for c, a, b in zip(["dba_name", "address", "risk"], prev[3:], r[3:]) if key(a) != key(b)]
            change = ",".join(diffs) or None
        if change:
            period += 1
            out.append((lic, iid, day, name, addr, risk, change, period))
        prev = r
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_licensee_history_matches_brute_force(spark, parts):
    d = dt.date
    records = [
        # A license that moves and is re-rated, with a repeated row and a re-typed name.
        (7, d(2010, 1, 5), 1, "Cafe Uno", "1 MAIN ST", "Risk 1 (High)"),
        (7, d(2010, 1, 5), 1, "Cafe Uno", "1 MAIN ST", "Risk 1 (High)"),
        (7, d(2010, 2, 5), 2, "CAFE  UNO ", "1 MAIN ST", "Risk 1 (High)"),
        (7, d(2010, 3, 5), 3, "CAFE UNO", "9 ELM ST", "Risk 1 (High)"),
        (7, d(2010, 3, 5), 4, "CAFE UNO", "9 ELM ST", None),
        (7, None, 5, "NEW OWNER", "9 ELM ST", None),
        # The same inspection id under two licenses; a license seen once.
        (8, d(2011, 6, 1), 4, "B", None, "Risk 2 (Medium)"),
        (9, d(2011, 6, 1), 6, None, None, None),
    ] + [(10, d(2012, 1, 1) + dt.timedelta(days=i), 100 + i, "HOT" if i < 20 else "HOT 2", "X", "Risk 3 (Low)")
         for i in range(40)]
    df = spark.createDataFrame(records, "license_no long, inspection_date date, inspection_id long, "
                                        "dba_name string, address string, risk string")
    out = licensee_history(df, n_parts=parts)
    assert out.columns == HISTORY_COLUMNS
    assert_same_rows([tuple(r) for r in out.collect()], _history_brute_force(records))


def test_comparison_key_ignores_case_and_spacing(spark):
    df = spark.createDataFrame([(" Cafe\tUno  ",), ("CAFE UNO",), (None,)], "v string")
    assert [r.k for r in df.select(comparison_key(F.col("v")).alias("k")).collect()] == ["CAFE UNO", "CAFE UNO", None]
