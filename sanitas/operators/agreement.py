"""The largest part of an entity's rows that agree with each other."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import cut_lineage


def best_agreement(variants: list[tuple[int, list[str | None]]], required: list[int]) -> list[str | None] | None:
    """The values of the largest set of rows without conflicts, where a variant is a number
    of equal rows and their values. Two rows conflict where both have a value and these
    differ. The set must have a value at the ``required`` places; None if there is no such
    set. Of equally large sets, the one with the smallest values is taken, nulls last.

    Values are fixed place by place. A choice is given up once the rows that agree with it
    are fewer than those of the best set so far."""
    width = len(variants[0][1]) if variants else 0
    rank = lambda value: (value is None, value or "")
    best = None

    def fix(place, rows, chosen):
        nonlocal best
        n = sum(count for count, _ in rows)
        # The final values are never smaller than the chosen ones: some may turn out null.
        if best and (-n, chosen) > (best[0], best[1][:place]):
            return
        if place == width:
            values = [next((v[i] for _, v in rows if v[i] is not None), None) for i in range(width)]
            if all(values[i] is not None for i in required):
                found = (-n, [rank(v) for v in values], values)
                best = min(best, found, key=lambda b: b[:2]) if best else found
            return
        by_value = defaultdict(list)
        for row in rows:
            by_value[row[1][place]].append(row)
        silent = by_value.pop(None, [])
        if not by_value and place not in required:
            fix(place + 1, silent, chosen + [rank(None)])
        for value, having in sorted(by_value.items(), key=lambda item: (-sum(n for n, _ in item[1]), item[0])):
            fix(place + 1, having + silent, chosen + [rank(value)])

    fix(0, variants, [])
    return best and best[2]


def largest_agreement(rows: DataFrame, key: str, attrs: list[str], required: list[str]) -> DataFrame:
    """One row per ``key`` with the values that its largest set of rows without conflicts
    has together, n_rows (all rows of the key) and n_dropped (those outside the set).

    Empty text counts as null, and rows without a key are left out. So are keys without a
    set that has all ``required`` attributes.

    Rows are counted by their distinct values first. Of these, only variants that can be
    part of the best set are compared in one place: those whose every value is shared, or
    left open, by as many rows as the most common complete variant has."""
    text = [F.when(F.length(a) > 0, F.col(a)).alias(a) for a in attrs]
    variants = cut_lineage(rows.where(F.col(key).isNotNull()).select(key, *text).groupBy(key, *attrs).agg(
        F.count(F.lit(1)).alias("n")), "agreement")
    complete = F.lit(True)
    for a in required:
        complete = complete & F.col(a).isNotNull()
    totals = cut_lineage(variants.groupBy(key).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("_variants"),
        F.coalesce(F.max(F.when(complete, F.col("n"))), F.lit(0)).alias("_least"),
        *[F.sum(F.when(F.col(a).isNull(), F.col("n")).otherwise(0)).alias(f"_open_{a}") for a in attrs]), "agreement")

    alone = variants.where(complete).join(totals.where("_variants = 1").select(key, "n_rows"), key).select(
        key, *attrs, "n_rows", F.lit(0).cast("bigint").alias("n_dropped"))

    several = variants.join(totals.where("_variants > 1"), key)
    for a in attrs:
        having = variants.where(F.col(a).isNotNull()).groupBy(key, a).agg(F.sum("n").alias("_having"))
        rare = having.join(totals, key).where(F.col("_having") + F.col(f"_open_{a}") < F.col("_least")).select(key, a)
        several = several.join(rare, [key, a], "left_anti")
    best = F.udf(lambda found: best_agreement([(r[0], r[1]) for r in found], [attrs.index(a) for a in required]), "array<string>")
    chosen = several.groupBy(key, "n_rows").agg(F.collect_list(F.struct("n", F.array(*attrs).alias("v"))).alias("_found"))
    chosen = cut_lineage(chosen.select(key, "n_rows", best("_found").alias("_best")).where("_best IS NOT NULL").select(
        key, *[F.col("_best")[i].alias(a) for i, a in enumerate(attrs)], "n_rows"), "agreement")
    dropped = disagreeing(variants, chosen, key, attrs).groupBy(key).agg(F.sum("n").alias("n_dropped"))
    return alone.unionByName(chosen.join(dropped, key, "left").withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0))))


def disagreeing(rows: DataFrame, chosen: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The ``rows`` of each key in ``chosen`` that conflict with its values. A largest set
    leaves out no row that agrees with it, so these are all the rows outside it."""
    other = chosen.select(key, *[F.col(a).alias(f"_of_{a}") for a in attrs])
    conflict = F.lit(False)
    for a in attrs:
        conflict = conflict | F.coalesce((F.length(a) > 0) & (F.col(a) != F.coalesce(f"_of_{a}", F.lit(""))), F.lit(False))
    return rows.join(other, key).where(conflict).select(*rows.columns)
