"""Dependencies and agreeing rows against versions that try every choice."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sanitas import jobs
from sanitas.operators.agreement import largest_agreement
from sanitas.operators.dependencies import discover_dependencies, spread_columns
from sanitas.sources.store import read_published
from sanitas.sources.tables import ADDRESS_KEY, LICENSEE_ATTRIBUTES
from tests.conftest import data_dir


def minimal_dependencies(columns, rows, percent):
    wrong = {}
    for size in range(len(columns)):
        for x in combinations(range(len(columns)), size):
            for y in set(range(len(columns))) - set(x):
                groups = defaultdict(Counter)
                for r in rows:
                    if r[y] is not None and all(r[i] is not None for i in x):
                        groups[tuple(r[i] for i in x)][r[y]] += 1
                n = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if 100 * n <= percent * len(rows):
                    wrong[x, y] = n
    return {(",".join(columns[i] for i in x), columns[y], n) for (x, y), n in wrong.items()
            if not any(b == y and set(a) < set(x) for a, b in wrong)}


@pytest.mark.parametrize("seed, percent", [(1, 0), (2, 2), (3, 10), (4, 25)])
def test_dependencies_are_those_of_all_column_sets(spark, seed, percent):
    rng = random.Random(seed)
    rows = []
    for _ in range(200):
        a, b, c = rng.randrange(30), rng.randrange(4), rng.choice(["x", "y", "", None])
        odd = rng.random() < 0.03
        rows.append((a, b, c, str(a % 7) if not odd else "?", float(a * b) if rng.random() < 0.9 else None))
    rows += rows[:20]
    columns = ["a", "b", "c", "d", "e"]
    table = spark.createDataFrame(rows, "a long, b long, c string, d string, e double")
    got = list(map(tuple, discover_dependencies(table, percent).collect()))
    assert len(got) == len(set(got)) and set(got) == minimal_dependencies(columns, rows, percent)


@pytest.mark.parametrize("task_rows", [100, 1_000_000])
def test_rows_are_dealt_by_columns_without_a_common_value(spark, monkeypatch, task_rows):
    monkeypatch.setattr("sanitas.operators.dependencies.TASK_ROWS", task_rows)
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        a, b = rng.randrange(150), rng.randrange(200)
        rows.append((a, b if rng.random() < 0.8 else None, "x" if a % 9 else "y", a % 4 if rng.random() < 0.95 else 5, str(a * b % 50)))
    columns = ["a", "b", "c", "d", "e"]
    table = spark.createDataFrame(rows, "a long, b long, c string, d long, e string")
    assert set(spread_columns(table, columns)[:2]) == {"a", "b"} and not {"c", "d"} & set(spread_columns(table, columns))
    got = list(map(tuple, discover_dependencies(table, 5).collect()))
    assert len(got) == len(set(got)) and set(got) == minimal_dependencies(columns, rows, 5)


def test_every_column_of_an_empty_table_is_constant(spark):
    got = discover_dependencies(spark.createDataFrame([], "a long, b string")).collect()
    assert set(map(tuple, got)) == {("", "a", 0), ("", "b", 0)}


def largest_set(rows, required):
    """Of all sets of rows that agree, the largest one's size and values."""
    best = None
    for size in range(len(rows), 0, -1):
        for chosen in combinations(rows, size):
            seen = [{r[i] for r in chosen} - {None} for i in range(len(rows[0]))]
            if all(len(s) < 2 for s in seen) and all(seen[i] for i in required):
                values = [min(s, default=None) for s in seen]
                best = min(best or values, values, key=lambda v: [(x is None, x or "") for x in v])
        if best:
            return size, best
    return None


def test_licenses_keep_their_largest_agreeing_set(spark):
    rng = random.Random(5)
    rows = {k: [tuple(rng.choice([None, "", "a", "a", "b", "é"][rng.randrange(2):]) for _ in range(4)) for _ in range(rng.randrange(1, 9))]
            for k in range(150)}
    expected = set()
    for k, held in rows.items():
        found = largest_set([tuple(v or None for v in r) for r in held], [1, 2])
        if found:
            expected.add((k, *found[1], len(held), len(held) - found[0]))
    table = spark.createDataFrame([(k, *r, 0) for k, held in rows.items() for r in held] + [(None, "a", "a", "a", "a", 0)],
                                  "id long, p string, q string, r string, s string, n_rows int").drop("n_rows")
    got = list(map(tuple, largest_agreement(table, "id", ["p", "q", "r", "s"], ["q", "r"]).collect()))
    assert len(got) == len(expected) > 50 and set(got) == expected
    assert largest_agreement(table.limit(0), "id", ["p", "q", "r", "s"], ["q", "r"]).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conflicting_licenses_are_published(spark, folder, monkeypatch):
    roots = []
    fresh = jobs.fresh_dir
    monkeypatch.setattr(jobs, "fresh_dir", lambda s, name: roots.append(fresh(s, name)) or roots[-1])
    result = jobs.repair_and_publish_strict(spark, data_dir(folder))
    published = {name: read_published(spark, roots[-1], name) for name in ("licensees", "locations", "inspections", "inspection_violations", "violations")}
    assert published["licensees"].count() == result.count() > 0
    assert published["licensees"].join(published["locations"], ADDRESS_KEY, "left_anti").isEmpty()
    assert published["inspection_violations"].count() > 0
    dropped = spark.read.parquet(f"{roots[-1]}/dropped_licensee_rows").join(result, "license_no", "left_semi").count()
    assert dropped == result.agg(F.sum("n_dropped")).first()[0] > 0
    # A license whose rows agree keeps all of them.
    agreed = jobs.normalize_licensees(spark, data_dir(folder)).select("license_no", *LICENSEE_ATTRIBUTES)
    assert agreed.join(result.where("n_dropped = 0"), "license_no", "left_anti").isEmpty()
