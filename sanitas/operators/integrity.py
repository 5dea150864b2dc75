"""Key and reference checks, and constraint enforcement before publishing.

Checks return every offending row (callers add a ``limit`` for a preview); enforcers
return counts per constraint so that a writer can refuse to publish.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.filters import all_present, any_null
from sanitas.session import cut_lineage


def null_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a null in any key part."""
    return df.where(any_null(keys))


def duplicate_keys(df: DataFrame, keys: list[str], include_null: bool = False,
                   name: str = "n_rows") -> DataFrame:
    """Key values found on two or more rows, with their row counts. Keys with a null
    part are skipped unless ``include_null`` (then null equals null)."""
    src = df if include_null else df.where(all_present(keys))
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def dependency_conflicts(df: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Functional-dependency violations of ``keys -> attrs``.

    Two rows with the same (non-null) key conflict when some attribute is non-null on
    both and differs; a null against a value is no conflict. Rows are collapsed into
    variants (distinct attribute tuples, null equal to null) with row counts ``c``. The
    result has one row per variant that conflicts with at least one other variant, with
    ``n_pairs`` = c times the rows of the variants it conflicts with, so that the sum of
    ``n_pairs`` counts ordered conflicting row pairs.

    No pairs are formed. Variants of one key and null pattern always conflict. For a variant
    v and another null pattern P of its key, the rows compatible with it are those of the
    variants with pattern P that agree with v on the attributes both have. Their totals come
    from an aggregation per (key, P, shared attributes, values) and are looked up by an
    equi-join. Conflicting rows = all rows of the key minus compatible rows.

    Only keys with several variants are looked at, and only the null patterns that a key has.
    Variants are stored once; in the lookup their values are compared by 128-bit hashes.
    """
    bits = {a: 1 << i for i, a in enumerate(attrs)}
    pattern = reduce(lambda a, b: a + b, [F.when(F.col(a).isNotNull(), F.lit(bit)).otherwise(F.lit(0)) for a, bit in bits.items()])
    variants = (df.where(all_present(keys)).groupBy(*keys, *attrs).agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_p", pattern.cast("int")))
    several = variants.groupBy(*keys).agg(F.sum("_c").alias("_tot"), F.count(F.lit(1)).alias("_n"),
                                          F.collect_set("_p").alias("_ps")).where("_n > 1").drop("_n")
    hashes = lambda cols: [F.xxhash64(*cols), F.xxhash64(F.lit(1), *cols)]
    own = [h.alias(n) for h, n in zip(hashes(attrs), ("_v1", "_v2"))]
    variants = cut_lineage(variants.join(several, keys).select("*", *own), "variants")

    # For each variant and each other pattern of its key, the attributes that both have.
    other = (variants.where(F.size("_ps") > 1).withColumn("_other", F.explode("_ps")).where("_other <> _p")
             .withColumn("_shared", F.col("_p").bitwiseAND(F.col("_other"))))
    # The hash skips nulls. Among variants with the same shared attributes these are always the others.
    values = hashes([F.when(F.col("_shared").bitwiseAND(F.lit(bit)) != 0, F.col(a)) for a, bit in bits.items()])
    values = [h.alias(n) for h, n in zip(values, ("_s1", "_s2"))]
    weights = (other.select(*keys, "_p", "_shared", *values, "_c", "_other")
               .groupBy(*keys, F.col("_p").alias("_of"), F.col("_other").alias("_for"), "_s1", "_s2").agg(F.sum("_c").alias("_w")))
    probes = other.select(*keys, F.col("_other").alias("_of"), F.col("_p").alias("_for"), *values, "_v1", "_v2")
    compatible = (probes.join(weights, [*keys, "_of", "_for", "_s1", "_s2"])
                  .groupBy(*keys, F.col("_for").alias("_p"), "_v1", "_v2").agg(F.sum("_w").alias("_compat")))
    conflicting = F.col("_tot") - F.col("_c") - F.coalesce(F.col("_compat"), F.lit(0))
    return (variants.join(compatible, [*keys, "_p", "_v1", "_v2"], "left")
            .withColumn("n_pairs", (F.col("_c") * conflicting).cast("bigint"))
            .where(F.col("n_pairs") > 0)
            .select(*keys, *attrs, "n_pairs"))


def orphans(child: DataFrame, parent: DataFrame, keys: list[str], parent_keys: list[str] | None = None) -> DataFrame:
    """Child rows whose reference matches no parent row; a null reference is an orphan."""
    parent_keys = parent_keys or keys
    p = parent.select(*[F.col(pk).alias(f"_pk{i}") for i, pk in enumerate(parent_keys)]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_pk{i}") for i, k in enumerate(keys)])
    return child.join(p, cond, "left_anti")


def orphans_of_all(child: DataFrame, parents: list[tuple[DataFrame, list[str], list[str]]]) -> DataFrame:
    """Child rows missing from every one of the parents (not merely from one)."""
    out = child
    for parent, keys, parent_keys in parents:
        out = orphans(out, parent, keys, parent_keys)
    return out


@dataclass
class KeyCheck:
    n_null_key_rows: int
    n_duplicate_keys: int
    duplicates: DataFrame

    @property
    def ok(self) -> bool:
        return self.n_null_key_rows == 0 and self.n_duplicate_keys == 0


def enforce_primary_key(df: DataFrame, keys: list[str]) -> KeyCheck:
    """Count rows with a null key part and key values on two or more rows."""
    dups = duplicate_keys(df, keys)
    counts = df.agg(F.count_if(any_null(keys)).alias("n_null")).first()
    return KeyCheck(int(counts["n_null"]), dups.count(), dups)


def foreign_key_violations(child: DataFrame, parent: DataFrame, keys: list[str],
                           parent_keys: list[str] | None = None) -> DataFrame:
    """Rows whose complete reference has no parent; a reference with a null part is exempt."""
    return orphans(child.where(all_present(keys)), parent, keys, parent_keys)


def not_null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with, per column, the number of null values."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
