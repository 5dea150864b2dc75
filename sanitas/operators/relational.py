"""Relational building blocks: consistent entities, child counts, exact lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consistent_entities(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per ``key`` whose rows all agree on every attribute, null counting as a
    value (all null agrees; null mixed with a value does not). Keys with any
    disagreement vanish.

    One aggregation: the smallest and largest attribute tuple per key must be equal.
    Partial aggregation keeps a hot key cheap.
    """
    packed = F.struct(*[F.struct(F.col(a).isNull().alias("n"), F.col(a).alias("v")).alias(a) for a in attrs])
    agg = df.groupBy(key).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    return (agg.where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, *[F.col(f"_lo.{a}.v").alias(a) for a in attrs]))


def conflicting_attributes(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per key: its row count and the names of the attributes that take more than one
    distinct value (null counting as a value), in ``attrs`` order."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for a in attrs:
        tagged = F.struct(F.col(a).isNull().alias("n"), F.col(a).alias("v"))
        aggs += [F.min(tagged).alias(f"_lo_{a}"), F.max(tagged).alias(f"_hi_{a}")]
    agg = df.groupBy(key).agg(*aggs)
    names = F.array(*[F.when(~F.col(f"_lo_{a}").eqNullSafe(F.col(f"_hi_{a}")), F.lit(a)) for a in attrs])
    return agg.select(key, "n_rows", F.filter(names, lambda x: x.isNotNull()).alias("conflicting_columns"))


def count_children(parent: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    """Add to each parent row the number of child rows with its key, 0 when none."""
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return (parent.join(counts, key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def distinct_counted(df: DataFrame, cols: list[str], name: str = "n_rows") -> DataFrame:
    """Distinct rows over ``cols`` (null equal to null) with how many input rows each has."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def exact_lookup(keys: DataFrame, points: DataFrame, match: list[str], optional: str | None,
                 pick: str, values: list[str]) -> DataFrame:
    """For each distinct key row, the point with the smallest ``pick`` whose ``match``
    columns are equal and whose ``optional`` column is equal unless the key's is null.
    Keys without a match get nulls."""
    k = keys.select(*match, *([optional] if optional else [])).distinct()
    p = points.select(*[F.col(c).alias(f"_p_{c}") for c in match + ([optional] if optional else []) + [pick] + values])
    cond = None
    for c in match:
        part = F.col(c) == F.col(f"_p_{c}")
        cond = part if cond is None else cond & part
    if optional:
        cond = cond & (F.col(optional).isNull() | (F.col(optional) == F.col(f"_p_{optional}")))
    best = F.min(F.struct(F.col(f"_p_{pick}").alias(pick), *[F.col(f"_p_{v}").alias(v) for v in values]))
    group = match + ([optional] if optional else [])
    found = k.join(p, cond, "left").groupBy(*group).agg(best.alias("_best"))
    return found.select(*group, F.col(f"_best.{pick}").alias(pick), *[F.col(f"_best.{v}").alias(v) for v in values])
