"""Budgets by hand, and documents chosen within them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sanitas.llm.mixing import allot, mix


def test_shortages_go_to_siblings_first():
    leaves = {("web", "a"): 10, ("web", "b"): 1000, ("books", "c"): 1000}
    assert allot(leaves, {}, 400) == {("web", "a"): 10, ("web", "b"): 190, ("books", "c"): 200}
    small = {("web", "a"): 10, ("web", "b"): 20, ("books", "c"): 1000}
    assert allot(small, {}, 400) == {("web", "a"): 10, ("web", "b"): 20, ("books", "c"): 370}
    assert allot(leaves, {("web",): 3.0, ("web", "b"): 0}, 400) == {("web", "a"): 10, ("web", "b"): 0, ("books", "c"): 390}
    assert allot(leaves, {}, 1e9) == leaves and allot({}, {}, 5) in ({}, {(): 0.0})


@pytest.mark.parametrize("bucket_rows", [10, 50_000])
def test_leaves_keep_to_their_budget(spark, bucket_rows):
    docs = [(i, "w " * (i % 40 + 1), None if i % 9 == 0 else "ab"[i % 2], i % 3) for i in range(600)]
    docs += [(700, None, "a", 1), (701, "", "b", 1), (None, "x y", "a", 0), docs[5]]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, epoch int")
    weights = {("a",): 5.0, ("b",): 1.0, ("",): 1.0}
    got = mix(table, {"source": F.col("source")}, weights, budget_share=0.9, max_epochs=2, bucket_rows=bucket_rows).collect()
    size = lambda t: len((t or "").split())
    total, taken = Counter(), Counter()
    for _, text, source, _ in docs:
        total[source or ""] += size(text)
    epochs = defaultdict(list)
    for r in got:
        taken[r.source or ""] += size(r.text)
        epochs[r.doc_id, r.text].append(r.epoch)
    budget = allot({(k,): 2 * v for k, v in total.items()}, weights, 0.9 * sum(total.values()))
    for (source,), tokens in budget.items():
        assert tokens - 80 < taken[source] <= tokens + 1e-6
    assert {701} <= {r.doc_id for r in got}
    assert all(max(e) <= 1 for e in epochs.values())
    assert mix(table.limit(0), {"source": F.col("source")}, {}).collect() == []
