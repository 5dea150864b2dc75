"""Joins to a side too large to broadcast give what plain joins give."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sanitas.llm import joins


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("marks", [1 << 28, 1 << 16])
def test_marks_lose_no_partner(spark, monkeypatch, how, marks):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "MARKS", marks)
    big = spark.range(-3000, 3000).select(F.when(F.col("id") != 5, F.col("id")).alias("id"), (F.col("id") % 3).cast("int").alias("version"))
    side = spark.range(-9000, 9000, 7).select("id", (F.col("id") % 2).cast("int").alias("version"), F.lit("x").alias("found"))
    for part in (side, side.limit(1)):
        got = joins.join_checked(big, part, ["id", "version"], how)
        expected = big.join(part, ["id", "version"], how)
        assert got.columns == expected.columns and Counter(got.collect()) == Counter(expected.collect())


def test_only_rows_with_a_marked_key_move(spark):
    marked, unmarked = joins._by_mark(spark.range(10_000), spark.range(0, 10_000, 100), ["id"])
    assert marked.count() == 100 and unmarked.count() == 9_900
