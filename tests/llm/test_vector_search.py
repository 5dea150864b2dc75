"""The best vectors against all inner products."""

import math
import random

import pytest

from sanitas.llm import vector_search
from sanitas.llm.vector_search import top_k


@pytest.mark.parametrize("block", [4096, 60])
def test_best_are_those_of_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = random.Random(block)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(6)]) for i in range(500)]
    rows += [(i, [1.0] * 6) for i in range(500, 560)] + [(600, [2.0, 3.0]), (620, []), (640, None), (641, [1.0, None] * 3), (660, [math.inf] * 6), (None, [1.0] * 6), rows[40]]
    whole = {i: [math.floor(64 * x) for x in v] + [0] * (6 - len(v)) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in whole:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cell int")
    assert sorted(map(tuple, top_k(table, k=7, pivots=5, rings=3).collect())) == sorted(expected)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [2.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(table).collect())) == [(0, 1, 20, 8192), (0, 2, 3, -4096), (20, 1, 0, 8192), (20, 2, 3, -8192)]
    assert top_k(table.limit(0)).collect() == []
