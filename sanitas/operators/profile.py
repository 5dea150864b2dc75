"""Column profiling. Each profile is one (or a few) aggregations over the table, never a
loop over collected rows; results are small long-format tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.operators.ordered import rows_before


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _long(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) rows."""
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")


def profile_info(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type name, row count and non-null count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(types[c]).alias("data_type"), F.col("_n").alias("n_rows"),
                        F.col(f"nn_{i}").alias("n_non_null"))
               for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def profile_nulls(df: DataFrame) -> DataFrame:
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").cast("bigint").alias("n_null"))
               for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def profile_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column.

    Several exact distinct counts in one aggregation make Spark expand every row once per
    column; one small aggregation per column instead reads only that column."""
    parts = [df.select(F.lit(c).alias("column_name"), F.count_distinct(F.col(c)).alias("n_distinct"))
             for c in df.columns]
    return reduce(DataFrame.unionByName, parts)


def profile_distinct_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one pass.

    Each value is reduced to a 64-bit hash (doubles first normalised so that -0.0 equals
    0.0), the columns are unpivoted into (column_name, hash) rows, and one estimator per
    column name is aggregated; one aggregation over many wide estimator buffers would be
    far slower."""
    def hashed(name):
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        return F.when(c.isNotNull(), F.xxhash64(c)).alias(name)
    cols = df.columns
    long = df.select(*[hashed(c) for c in cols]).unpivot([], cols, "column_name", "value")
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_approx"))
    every = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return every.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_distinct_approx"), F.lit(0)).cast("bigint").alias("n_distinct_approx"))


def count_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.col(col)).alias("n_non_null"),
                  F.count_if(F.col(col).rlike(pattern)).alias("n_matching"))


def nulls_where(df: DataFrame, condition_name: str, condition: Column, cols: list[str]) -> DataFrame:
    agg = df.agg(F.count_if(condition).alias("_n"),
                 *[F.count_if(condition & F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(condition_name).alias("condition"), F.lit(c).alias("column_name"),
                        F.col("_n").cast("bigint").alias("n_rows"), F.col(f"n_{i}").cast("bigint").alias("n_null"))
               for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def profile_skew(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected sample skewness: sqrt(n(n-1))/(n-2) * m3 / m2^1.5; null for n < 3
    and 0 for a constant column."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("_mean"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    moments = long.join(F.broadcast(stats), "column_name").groupBy("column_name", "n", "_min", "_max").agg(
        F.avg(F.pow(F.col("value") - F.col("_mean"), 2)).alias("_m2"),
        F.avg(F.pow(F.col("value") - F.col("_mean"), 3)).alias("_m3"))
    n = F.col("n").cast("double")
    g1 = F.col("_m3") / F.pow(F.col("_m2"), 1.5)
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
             .when(F.col("_min") == F.col("_max"), F.lit(0.0))
             .otherwise(F.sqrt(n * (n - 1)) / (n - 2) * g1))
    names = F.array(*[F.lit(c) for c in cols])
    every = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return every.join(moments, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), skew.alias("skewness"))


def profile_histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's minimum and maximum (the last bin also
    holds the maximum; a constant column uses min - 0.5 .. max + 0.5). Empty bins are
    listed with a count of 0."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = (stats.withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")))
             .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")))
             .withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    # One row per column: a size-bounded broadcast.
    near = F.floor((F.col("value") - F.col("_lo")) / F.col("_width"))
    binned = long.join(F.broadcast(stats.select("column_name", "_lo", "_width")), "column_name").withColumn("_near", near)
    # The division may round a value on an edge to the wrong side of it; the edges decide.
    edge = lambda k: F.col("_lo") + k * F.col("_width")
    moved = (F.when(F.col("value") < edge(F.col("_near")), F.col("_near") - 1)
              .when(F.col("value") >= edge(F.col("_near") + 1), F.col("_near") + 1).otherwise(F.col("_near")))
    binned = binned.withColumn("bin", F.greatest(F.least(moved, F.lit(bins - 1)), F.lit(0)).cast("int"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n_values"))
    grid = stats.select("column_name", "_lo", "_width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_width")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_width")).alias("upper"),
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values")))


def _whiskers(long: DataFrame, quartiles: DataFrame) -> DataFrame:
    q = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = long.join(F.broadcast(q.select("column_name", "_lo", "_hi")), "column_name")
    w = joined.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"))
    out = q.join(w, "column_name", "left")
    counted = long.join(F.broadcast(out.select("column_name", "whisker_low", "whisker_high")), "column_name").groupBy(
        "column_name").agg(F.count_if((F.col("value") < F.col("whisker_low"))
                                      | (F.col("value") > F.col("whisker_high"))).alias("n_outliers"))
    return out.join(counted, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"))


def exact_quantiles(long: DataFrame, probs: list[float], names: list[str]) -> DataFrame:
    """Exact linearly interpolated quantiles per column_name of a (column_name, value)
    table: the p quantile sits at position p(n-1) of the sorted values.

    Values are counted, ranked by a distributed running sum (no single task holds a
    column), and each quantile reads the two values around its position."""
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    ranked = rows_before(counts, ["column_name", "value"], weight="_c", name="_global")
    # Positions are counted across all columns; make them relative to each column.
    firsts = ranked.groupBy("column_name").agg(F.min("_global").alias("_first"))
    ranked = ranked.join(F.broadcast(firsts), "column_name").withColumn("_start", F.col("_global") - F.col("_first"))
    n = counts.groupBy("column_name").agg(F.sum("_c").alias("_n"))
    targets = n.select("column_name", "_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), (F.lit(p) * (F.col("_n") - 1)).alias("pos"))
        for p, name in zip(probs, names)])).alias("t")).select(
        "column_name", "_n", "t.q", "t.pos",
        F.floor("t.pos").cast("bigint").alias("_k0"), F.ceil("t.pos").cast("bigint").alias("_k1"))
    # Targets are a few rows per column: a size-bounded broadcast.
    hits = ranked.join(F.broadcast(targets), "column_name").where(
        ((F.col("_k0") >= F.col("_start")) & (F.col("_k0") < F.col("_start") + F.col("_c")))
        | ((F.col("_k1") >= F.col("_start")) & (F.col("_k1") < F.col("_start") + F.col("_c"))))
    picked = hits.groupBy("column_name", "q", "pos", "_k0", "_k1").agg(
        F.min(F.when((F.col("_k0") >= F.col("_start")) & (F.col("_k0") < F.col("_start") + F.col("_c")),
                     F.col("value"))).alias("_v0"),
        F.min(F.when((F.col("_k1") >= F.col("_start")) & (F.col("_k1") < F.col("_start") + F.col("_c")),
                     F.col("value"))).alias("_v1"))
    value = F.col("_v0") + (F.col("pos") - F.col("_k0")) * (F.col("_v1") - F.col("_v0"))
    return picked.groupBy("column_name").pivot("q", names).agg(F.first(value))


def profile_boxplot(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers at the last values within
    1.5 IQR of the quartiles, and the number of values outside the whiskers."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    quartiles = exact_quantiles(long, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return _with_all_columns(df, cols, _whiskers(long, quartiles))


def profile_boxplot_approx(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Box-plot figures from ``percentile_approx`` quartiles (rank error about n/accuracy)."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    quartiles = q.select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    return _with_all_columns(df, cols, _whiskers(long, quartiles))


def _with_all_columns(df: DataFrame, cols: list[str], result: DataFrame) -> DataFrame:
    every = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return every.join(result, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"))


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with counts and ranks; ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col(col).asc()).limit(k)
    # At most k rows remain, so this window is tiny.
    return top.select(F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col(col).asc())).alias("rank"),
                      col, "n_rows")
