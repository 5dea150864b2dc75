"""Chooses documents so that a corpus has given shares of its domains, languages and sources.

The shares form a tree. A budget of tokens is handed down from its root: each child gets
its weight's part, but never more than its leaves can give in ``max_epochs`` passes. What
a child can't take goes to its siblings, and only what none of them can take is missing
from the parent, where the siblings of that one take it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.session import cut_lineage


def allot(leaves: dict[tuple, float], weights: dict[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for each leaf. ``leaves`` has what each path can give, all paths as long.
    ``weights`` has a weight for a path or the beginning of one; without one it is 1."""
    depth = len(next(iter(leaves), ()))
    most, below = defaultdict(float), defaultdict(set)
    for path, tokens in leaves.items():
        wanted = all(weights.get(path[:k], 1.0) > 0 for k in range(1, depth + 1))
        for k in range(depth + 1):
            most[path[:k]] += tokens if wanted else 0.0
            if k:
                below[path[:k - 1]].add(path[:k])
    out, level = {}, {(): min(budget, most[()])}
    for _ in range(depth):
        lower = {}
        for parent, left in level.items():
            open_ = sorted(below[parent], key=lambda c: (most[c] / (weights.get(c, 1.0) or 1.0), str(c)))
            total = sum(weights.get(c, 1.0) for c in open_)
            for child in open_:  # those that run out first come first, so all later ones share the rest
                weight = weights.get(child, 1.0)
                lower[child] = min(most[child], left * weight / total) if most[child] else 0.0
                left, total = left - lower[child], total - weight
        level = lower
    out.update(level)
    return out


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple, float], budget_share: float = 1.0,
        max_epochs: int = 2, seed: int = 11, bucket_rows: int = 50_000) -> DataFrame:
    """The chosen rows of ``docs`` (doc_id, text and any others) with ``epoch``, from 0 on.

    ``levels`` names the tree's levels from the root and says how they follow from a row;
    nulls are a value of their own. The budget is ``budget_share`` of all tokens, which are
    words here. In each epoch the documents of a leaf come in an order of their own, drawn
    by ``seed``; a leaf gives whole epochs and the beginning of one more, as far as its
    budget reaches. Rows that are equal in doc_id and text are chosen together. Documents
    without words have no tokens and come with the first epoch of their leaf.

    The driver gets one row per leaf, so there should be at most some 100,000 sources."""
    names = [f"_level{k}" for k in range(len(levels))]
    keyed = docs.withColumns(dict(zip(names, (F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()))) | {
        "_tokens": F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"),
        "_key": F.xxhash64("doc_id", "text")})
    sizes = cut_lineage(keyed.select("_key", "_tokens", *names), "mixing")
    total = {tuple(r[n] for n in names): (r["tokens"], r["docs"])
             for r in sizes.groupBy(*names).agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")).collect()}
    given = allot({p: t * max_epochs for p, (t, _) in total.items()}, weights, budget_share * sum(t for t, _ in total.values()))
    buckets = 1 + max((n for _, n in total.values()), default=0) // bucket_rows
    plan = [(*p, int(given[p] // t) if t else 1, given[p] % t if t else 0.0) for p, (t, _) in total.items()]
    plan = docs.sparkSession.createDataFrame(plan, ", ".join([f"{n} string" for n in names] + ["_whole int", "_rest double"]))

    # The order of the epoch that is cut short. Its buckets are summed first; only the one
    # in which the budget ends is looked at row by row.
    drawn = F.xxhash64("_key", F.col("_whole"), F.lit(seed))
    dealt = sizes.join(F.broadcast(plan), names).withColumn("_order", drawn).withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.lit(buckets)))
    sums = dealt.groupBy(*names, "_bucket").agg(F.sum("_tokens").alias("_sum"))
    before = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut_lineage(sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))), "mixing")
    ends = sums.join(F.broadcast(plan), names).where("_before <= _rest AND _before + _sum > _rest").select(*names, "_bucket", "_before", "_rest")
    upto = Window.partitionBy(*names, "_bucket").orderBy("_order", "_key")
    last = (dealt.drop("_rest").join(F.broadcast(ends), [*names, "_bucket"])
            .withColumn("_upto", F.sum("_tokens").over(upto)).where(F.col("_before") + F.col("_upto") <= F.col("_rest"))
            .groupBy(*names, "_bucket").agg(F.max("_order").alias("_end")))
    last = cut_lineage(ends.select(*names, F.col("_bucket").alias("_cut")).join(last.withColumnRenamed("_bucket", "_cut"), [*names, "_cut"], "left"), "mixing")

    found = keyed.join(F.broadcast(plan), names).join(F.broadcast(last), names, "left").withColumn("_order", drawn)
    bucket = F.pmod(F.shiftright("_order", 20), F.lit(buckets))
    more = (F.col("_rest") > 0) & (F.col("_tokens") > 0) & (
        F.col("_cut").isNull() | (bucket < F.col("_cut")) | ((bucket == F.col("_cut")) & (F.col("_order") <= F.col("_end"))))
    epochs = F.when(F.col("_tokens") > 0, F.col("_whole") + F.when(more, 1).otherwise(0)).otherwise(1)
    found = found.withColumn("_epochs", epochs).where("_epochs > 0")
    return found.select(*[F.col(c) for c in docs.columns if c != "epoch"], F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch"))
