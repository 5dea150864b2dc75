"""Recipes that reshape a table, against a plain version of their steps."""

import re

import pytest
from pyspark.sql import functions as F

from sanitas import jobs
from sanitas.operators.recipe import read_recipe, reshape
from sanitas.plans import staging
from tests.conftest import assert_same_rows, data_dir

SPACE = " \t\n\x0b\x0c\r"


def unnesting_log(rows):
    """Rows after each of the twelve steps, and what it changed."""
    log = [(len(rows), 0)]
    split = [(i if k == 0 else None, piece) for i, text in rows for k, piece in enumerate([None] if text is None else text.split("|"))]
    log += [(len(split), len(split) - len(rows)), (len(split), sum(i is None for i, _ in split))]
    parts = [(None, None) if p is None else (p.split("- Comments:", 1) + [None])[:2] for _, p in split]
    log.append((len(split), sum(c is not None for _, c in parts)))
    cells = [((None, None) if h is None else (h.split(".", 1) + [None])[:2]) + [c] if h is not None else [None, None, c] for h, c in parts]
    log += [(len(split), sum(t is not None for _, t, _ in cells))] + [(len(split), 0)] * 3
    kept = [c for c in cells if c[0] is not None and c[0].strip(SPACE)]
    log.append((len(kept), len(cells) - len(kept)))
    changed = lambda values, f: (len(kept), sum(v is not None and f(v) != v for v in values))
    log.append(changed([t for _, t, _ in kept], lambda v: v.strip(SPACE)))
    comments = [c for _, _, c in kept]
    log.append(changed(comments, lambda v: v.strip(SPACE)))
    log.append(changed([c and c.strip(SPACE) for c in comments], lambda v: re.sub(f"[{SPACE}]+", " ", v)))
    return [(no, *x) for no, x in enumerate(log, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unnesting_recipe_gives_the_unnested_table(spark, folder):
    raw = jobs.Inputs(spark, data_dir(folder)).raw.select("inspection_id", "violations")
    rows, log = reshape(raw, read_recipe("unnest_violations"))
    got, expected = staging.typed_entries(rows), staging.unnest_violations(raw)
    assert_same_rows([tuple(r) for r in got.entries.collect()], [tuple(r) for r in expected.entries.drop("entry_no").collect()])
    assert got.rejects.count() == expected.rejects.count()
    assert sorted(map(tuple, log.collect())) == unnesting_log([tuple(r) for r in raw.collect()])
    assert sorted(map(tuple, jobs.replay_unnesting_recipe(spark, data_dir(folder)).collect())) == sorted(map(tuple, log.collect()))


def test_steps_see_the_result_of_the_one_before(spark):
    rows = spark.createDataFrame([(1, "a;b ; ", "x"), (2, None, "y"), (3, "", "z")], "id long, text string, tag string").coalesce(1)
    out, log = reshape(rows, [{"step": "fill_down", "column": "text"}, {"step": "split_rows", "column": "text", "at": ";"}, {"column": "text", "change": "trim"},
                              {"step": "remove_blank_rows", "column": "text"}, {"column": "text", "change": "to_upper_case", "where": {"values": ["b"]}}])
    assert sorted(out.collect(), key=str) == sorted([(1, "a", "x"), (None, "B", None), (2, "a", "y"), (None, "B", None)], key=str)
    assert sorted(map(tuple, log.collect())) == [(1, 3, 1), (2, 7, 4), (3, 7, 4), (4, 4, 3), (5, 4, 2)]
    with pytest.raises(ValueError):
        reshape(rows, [{"step": "sort", "column": "id"}])


def test_filling_down_moves_the_rows_once(spark):
    from sanitas.operators import ordered
    plans = []
    keep, ordered.cut_lineage = ordered.cut_lineage, lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, purpose)
    try:
        out = ordered.fill_down(spark.range(100).withColumn("v", F.expr("nullif(id % 7, 1)")), "v", ["id"])
    finally:
        ordered.cut_lineage = keep
    assert len(plans) == 1 and plans[0].count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plans[0]
    assert out.count() == 100
