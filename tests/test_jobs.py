"""Jobs without reference SQL, checked against plain-Python versions of their rules, exact
round trips and laws, on the regular tables and on the folder of odd rows."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from sanitas import jobs
from sanitas.plans import updates
from sanitas.streaming import feed
from sanitas.sources.tables import LICENSEE_ATTRIBUTES, LICENSEE_COLUMNS, RAW_COLUMNS
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _raw(folder):
    cols = ", ".join(RAW_COLUMNS)
    return duckdb_rows(f"SELECT {cols} FROM food_inspections", data_dir(folder))


def _rules(folder):
    return duckdb_rows("SELECT rule_id, step_no, column_name, from_value, to_value, gate_column, gate_min, gate_max "
                       "FROM edit_rules", data_dir(folder))


def clean_licensees_by_hand(folder, hits=None):
    """The cleaning rules applied row by row; ``hits`` collects, per rule id, how often it
    applied and how often its gate held it back."""
    hits = {} if hits is None else hits
    raw = [dict(zip(RAW_COLUMNS, r)) for r in _raw(folder)]
    table = [{c: r[c] for c in LICENSEE_COLUMNS} for r in raw]
    rules = _rules(folder)
    for step in sorted({r[1] for r in rules}):
        step_rules = {}
        for rid, _, col, frm, to, gcol, lo, hi in sorted(r for r in rules if r[1] == step):
            step_rules.setdefault((col, frm), (to, gcol, lo, hi, rid))
        counts = {}
        for (_, _), (_, gcol, _, _, _) in step_rules.items():
            if gcol and gcol not in counts:
                counts[gcol] = {}
                for row in table:
                    counts[gcol][row[gcol]] = counts[gcol].get(row[gcol], 0) + 1
        new_table = []
        for row in table:
            new = dict(row)
            for (col, frm), (to, gcol, lo, hi, rid) in step_rules.items():
                if row[col] == frm:
                    n = counts[gcol][row[gcol]] if gcol else None
                    applied = gcol is None or ((lo is None or n >= lo) and (hi is None or n < hi))
                    if applied:
                        new[col] = to
                    hit = hits.setdefault(rid, [0, 0])
                    hit[0 if applied else 1] += 1
            new_table.append(new)
        table = new_table
    out = []
    for row in table:
        lic = row["license_no"]
        lic_n = int(lic) if lic is not None and lic != "0" and re.fullmatch(r"-?[0-9]+", lic) else None
        state = row["state"] if row["state"] not in (None, "") else "IL"
        out.append(tuple({**row, "license_no": lic_n, "state": state}[c] for c in LICENSEE_COLUMNS))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_licensees_matches_hand_rules(spark, folder):
    hits = {}
    assert_same_rows(_rows(jobs.clean_licensees(spark, data_dir(folder))), clean_licensees_by_hand(folder, hits))
    coverage = {r.rule_id: [r.n_applied, r.n_gated_out] for r in jobs.edit_rule_coverage(spark, data_dir(folder)).collect()}
    assert {k: v for k, v in coverage.items() if v != [0, 0]} == hits


def _haversine(lat1, lon1, lat2, lon2):
    r = 6_371_008.8
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


def repair_by_hand(rows, points):
    out = []
    for row in rows:
        r = dict(row)
        if (r["latitude"] is None or r["longitude"] is None) and None not in (r["address"], r["city"], r["state"]):
            hits = sorted(p for p in points if (p[1], p[2], p[3]) == (r["address"], r["city"], r["state"])
                          and (r["zip"] is None or p[4] == r["zip"]))
            if hits:
                r["latitude"] = r["latitude"] if r["latitude"] is not None else hits[0][5]
                r["longitude"] = r["longitude"] if r["longitude"] is not None else hits[0][6]
        if (r["city"] is None or r["zip"] is None) and r["latitude"] is not None and r["longitude"] is not None:
            near = sorted((_haversine(r["latitude"], r["longitude"], p[5], p[6]), p[0], p) for p in points)
            near = [n for n in near if n[0] <= 5.0]
            if near:
                p = near[0][2]
                r["city"] = r["city"] if r["city"] is not None else p[2]
                r["zip"] = r["zip"] if r["zip"] is not None else p[4]
        out.append(tuple(r[c] for c in LICENSEE_COLUMNS))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_locations_matches_hand_rules(spark, folder):
    raw = [dict(zip(RAW_COLUMNS, r)) for r in _raw(folder)]
    points = duckdb_rows("SELECT point_id, address, city, state, zip, latitude, longitude FROM address_points",
                         data_dir(folder))
    got = _rows(jobs.repair_locations(spark, data_dir(folder)))
    assert_same_rows(got, repair_by_hand(raw, points))


@pytest.mark.parametrize("folder", FOLDERS)
def test_strict_licensees_agree_and_are_complete(spark, folder):
    t = jobs.Inputs(spark, data_dir(folder))
    rows = [r.asDict() for r in t.repaired.collect()]
    by_license = {}
    for r in rows:
        if r["license_no"] is not None:
            by_license.setdefault(r["license_no"], set()).add(tuple(r[a] for a in LICENSEE_ATTRIBUTES))
    expected = [(lic,) + next(iter(v)) for lic, v in by_license.items()
                if len(v) == 1 and all(x not in (None, "") for x in next(iter(v))[3:7])]
    got = _rows(jobs.normalize_licensees(spark, data_dir(folder)))
    assert_same_rows(got, expected)
    conflicts = {r.license_no: r for r in jobs.license_conflicts(spark, data_dir(folder)).collect()}
    assert set(conflicts) == set(by_license) - {e[0] for e in expected}


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_round_trip_keeps_every_value(spark, folder):
    back = jobs.export_csv_round_trip(spark, data_dir(folder))
    original = _raw(folder)
    # The one allowed change: an empty string may come back as null.
    blank = lambda rows: [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(blank(_rows(back)), blank(original))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_keeps_rows_and_values(spark, folder):
    assert_same_rows(_rows(jobs.ingest_raw_inspections(spark, data_dir(folder))), _raw(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_merge_is_idempotent_and_streaming_agrees(spark, folder):
    d = data_dir(folder)
    base = spark.read.parquet(os.path.join(d, "food_inspections.parquet")).select(*RAW_COLUMNS)
    events = spark.read.parquet(os.path.join(d, "inspection_updates.parquet"))
    once = updates.apply_updates(base, events)
    twice = updates.apply_updates(once, events)
    assert_same_rows(_rows(once), _rows(twice))
    # In several batches, in either order: the winners found so far are carried along.
    halves = events.randomSplit([0.5, 0.5], seed=3)
    carried = updates.merge_winners(updates.winners(halves[1]), halves[0])
    assert_same_rows(_rows(updates.apply_winners(base, carried)), _rows(once))
    carried = updates.merge_winners(updates.winners(halves[0]), halves[1])
    assert_same_rows(_rows(updates.apply_winners(base, carried)), _rows(once))
    assert_same_rows(_rows(feed.stream_ingest_updates(spark, d)), _rows(once))


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_activity_and_stream_unnest(spark, folder):
    d = data_dir(folder)
    expected = duckdb_rows("""
      WITH ev AS (SELECT DISTINCT ON (update_id) * FROM inspection_updates)
      SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, change_type,
             CAST(count(*) AS BIGINT), CAST(count(DISTINCT inspection_id) AS BIGINT),
             CAST(count(*) FILTER (WHERE CAST(published_at AT TIME ZONE 'UTC' AS DATE) -
               try_strptime(inspection_date, '%m/%d/%Y')::DATE > 30) AS BIGINT)
      FROM ev GROUP BY ALL""", d)
    assert_same_rows(_rows(feed.stream_feed_activity(spark, d)), expected)
    entries = feed.stream_unnest_violations(spark, d)
    keys = entries.groupBy("update_id", "entry_no").count()
    assert keys.where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_profiles_stay_within_their_bounds(spark, folder):
    d = data_dir(folder)
    exact = {r.column_name: r.n_distinct for r in jobs.profile_distinct(spark, d).collect()}
    for r in jobs.profile_distinct_approx(spark, d).collect():
        assert abs(r.n_distinct_approx - exact[r.column_name]) <= 0.1 * exact[r.column_name] + 1
    values = {c: sorted(v[0] for v in duckdb_rows(f"SELECT CAST({c} AS DOUBLE) FROM food_inspections "
                                                 f"WHERE {c} IS NOT NULL", d))
              for c in ["inspection_id", "latitude", "longitude"]}
    for r in jobs.profile_boxplot_approx(spark, d).collect():
        s = values[r.column_name]
        n = len(s)
        for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            target = p * (n - 1)
            ranks = [i for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_counts_add_up(spark, folder):
    d = data_dir(folder)
    results = jobs.report_results(spark, d).collect()
    violations = jobs.report_violations(spark, d).collect()
    pairs = jobs.normalize_violations(spark, d).collect()
    if len({p.violation_id for p in pairs}) == len(pairs):
        assert sum(r.violation_count for r in results) == len(violations)
    counts = {r.inspection_id: r.violation_count for r in jobs.violation_counts(spark, d).collect()}
    for r in results:
        assert counts[r.inspection_id] == r.violation_count


@pytest.mark.parametrize("folder", FOLDERS)
def test_cascade_never_grows_and_keeps_parents(spark, folder):
    rows = {r.table_name: r for r in jobs.cascade_orphan_removal(spark, data_dir(folder)).collect()}
    assert set(rows) == {"locations", "licensees", "inspections", "citations", "violations"}
    assert all(r.n_after <= r.n_before for r in rows.values())
    assert rows["locations"].n_after == rows["locations"].n_before
    assert rows["violations"].n_after == rows["violations"].n_before


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepare_lenient_and_differences_match_hand_rules(spark, folder):
    d = data_dir(folder)
    t = jobs.Inputs(spark, d)
    rows = [r.asDict() for r in t.repaired.collect()]
    upper = {"dba_name", "aka_name", "state", "city", "address"}
    prepared = {}
    order = ["inspection_id", "dba_name", "aka_name", "facility_type", "address", "city", "state", "zip",
             "latitude", "longitude"]
    for r in rows:
        r = {k: (v.upper() if k in upper and v is not None else v) for k, v in r.items()}
        if None in (r["license_no"], r["address"], r["zip"]):
            continue
        key = tuple(_nulls_last(r[c]) for c in order)
        if r["license_no"] not in prepared or key < prepared[r["license_no"]][0]:
            prepared[r["license_no"]] = (key, r)
    expected = [tuple(r[c] for c in LICENSEE_COLUMNS) for _, r in prepared.values()]
    assert_same_rows(_rows(jobs.prepare_lenient(spark, d)), expected)

    strict_rows = {r.license_no: tuple(r[a] for a in LICENSEE_ATTRIBUTES)
                   for r in jobs.normalize_licensees(spark, d).collect()}
    lenient_rows = {r.license_no: tuple(r[a] for a in LICENSEE_ATTRIBUTES) for r in t.lenient.licensees.collect()}
    diffs = []
    for lic in set(strict_rows) | set(lenient_rows):
        s, l = lic in strict_rows, lic in lenient_rows
        same = s and l and strict_rows[lic] == lenient_rows[lic]
        if s != l or not same:
            diffs.append((lic, s, l, same))
    assert_same_rows(_rows(jobs.normalizer_differences(spark, d)), diffs)


def _audit_by_hand(name, rows, keys, attrs, include_null):
    null_key = sum(1 for r in rows if any(r[k] is None for k in keys))
    groups = {}
    for r in rows:
        if include_null or all(r[k] is not None for k in keys):
            groups.setdefault(tuple(r[k] for k in keys), []).append(r)
    duplicate = sum(1 for g in groups.values() if len(g) > 1)
    pairs = 0
    for key, g in groups.items():
        if any(k is None for k in key):
            continue
        for a in g:
            for b in g:
                if a is not b and any(a[x] is not None and b[x] is not None and a[x] != b[x] for x in attrs):
                    pairs += 1
    return {(name, "null_key"): null_key, (name, "duplicate_key"): duplicate, (name, "dependency"): pairs}


def test_integrity_audit_matches_hand_counts(spark):
    d = data_dir("sf0.01")
    t = jobs.Inputs(spark, d)
    insp = [r.asDict() for r in t.clean_insp.collect()]
    pairs = [r.asDict() for r in t.pairs.collect()]
    lic = [r.asDict() for r in t.repaired.collect()]
    cites = [r.asDict() for r in t.entries.collect()]
    locs = [dict(zip(["address", "city", "state", "zip", "latitude", "longitude"], k)) for k in
            {tuple(r[c] for c in ["address", "city", "state", "zip", "latitude", "longitude"]) for r in lic}]
    expected = {}
    expected.update(_audit_by_hand("inspections", insp, ["inspection_id"],
                                   ["license_no", "risk", "inspection_date", "inspection_type", "results"], False))
    expected.update(_audit_by_hand("violations", pairs, ["violation_id"], ["violation_title"], False))
    expected.update(_audit_by_hand("licensees", lic, ["license_no"], LICENSEE_ATTRIBUTES + ["longitude"], False))
    expected.update(_audit_by_hand("locations", locs, ["address", "city", "state", "zip"], ["latitude", "longitude"],
                                   True))
    licenses = {r["license_no"] for r in lic if r["license_no"] is not None}
    ids = {r["inspection_id"] for r in insp}
    codes = {p["violation_id"] for p in pairs}
    addr = {tuple(r[c] for c in ["address", "city", "state", "zip"]) for r in locs}
    expected[("inspections", "orphan_license")] = sum(1 for r in insp if r["license_no"] not in licenses)
    expected[("citations", "orphan_inspection")] = sum(1 for r in cites if r["inspection_id"] not in ids)
    expected[("licensees", "orphan_location")] = sum(
        1 for r in lic if None in (r["address"], r["city"], r["state"], r["zip"])
        or tuple(r[c] for c in ["address", "city", "state", "zip"]) not in addr)
    expected[("citations", "orphan_both")] = sum(
        1 for r in cites if r["violation_id"] not in codes and r["inspection_id"] not in ids)
    got = {(r.table_name, r.check_name): r.n_offending for r in jobs.integrity_audit(spark, d).collect()}
    assert got == expected


def test_end_to_end_resumes_and_publishes_all_or_nothing(spark, tmp_path):
    from sanitas.plans.end_to_end import run_pipeline
    from sanitas.sources.store import current_version
    d = data_dir("sf0.01")
    root = str(tmp_path / "run")
    first = {r.table_name: r for r in run_pipeline(spark, d, root=root).collect()}
    assert set(first) == {"violations", "locations", "licensees", "inspections", "inspection_violations"}
    ok = all(r.n_key_violations == 0 and r.n_fk_violations == 0 for r in first.values())
    assert all(r.published == ok for r in first.values())
    assert (current_version(spark, root + "/published") is not None) == ok
    again = {r.table_name: r for r in run_pipeline(spark, d, root=root).collect()}
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in first.items()}


def _fingerprint(name):
    import unicodedata
    bare = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).lower()
    kept = "".join(c for c in bare if c.isalnum() or c.isspace())
    return " ".join(sorted(set(kept.split())))


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_variant_clusters_match_python(spark, folder):
    counts = {}
    for (name,) in duckdb_rows("SELECT dba_name FROM food_inspections WHERE dba_name IS NOT NULL", data_dir(folder)):
        counts[name] = counts.get(name, 0) + 1
    clusters = {}
    for name, n in counts.items():
        clusters.setdefault(_fingerprint(name), []).append((name, n))
    expected = []
    for fp, names in clusters.items():
        if len(names) >= 2:
            top = min(names, key=lambda x: (-x[1], x[0]))[0]
            expected.append((fp, len(names), sum(n for _, n in names), sorted(x for x, _ in names), top))
    got = [(r.fingerprint, r.n_variants, r.n_rows, list(r.variants), r.most_common)
           for r in jobs.name_variant_clusters(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(expected)
    # Case, accents and punctuation never split a cluster.
    assert _fingerprint("Café  Rio, Inc.") == _fingerprint("CAFE RIO INC")
