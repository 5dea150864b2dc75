"""Order-dependent operators without a single-partition window.

A window without ``partitionBy`` moves the whole table into one task. These operators
range-partition the rows by the order key instead, which moves them once. Each range is
sorted and read from its first row to its last, with what is needed of the rows before
carried along from batch to batch. What lies in earlier ranges comes from a tiny table with
one row per range, so its size is bounded by the partition count.
The ranges are written first: Spark draws their borders from a sample, and two uses of an
unwritten result could be cut at different ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.session import cut_lineage


def _sort_keys(order_cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_cols]


def ordered_scan(df: DataFrame, order_cols: list[str], added: list[T.StructField], step: Callable, n_parts: int | None = None) -> DataFrame:
    """``df`` as a written table in ranges of ``order_cols`` (ascending, nulls last), with the
    ``added`` columns, the number of the row's range and its position there (_range, _row).

    ``step`` sees the rows of a range in order. It takes a batch of them and what it has
    carried on from the batch before (None at the start of a range), and returns the added
    columns and what to carry on."""
    def scan(batches):
        carried, row = None, 0
        for batch in batches:
            if batch.num_rows:
                columns, carried = step(batch, carried)
                places = pa.array(np.arange(row, row + batch.num_rows))
                row += batch.num_rows
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns, places], [*batch.schema.names, *[f.name for f in added], "_row"])

    n = n_parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = _sort_keys(order_cols)
    schema = T.StructType([*df.schema.fields, *added, T.StructField("_row", T.LongType())])
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).mapInArrow(scan, schema)
    return cut_lineage(ranged.withColumn("_range", F.spark_partition_id()), "ranges")


def rows_before(df: DataFrame, order_cols: list[str], weight: str | None = None,
                name: str = "_before", n_parts: int | None = None) -> DataFrame:
    """Add ``name``: the total weight (row count when ``weight`` is None) of the rows that
    sort strictly before each row. Rows must be unique on ``order_cols``."""
    def step(batch, total):
        sums = np.cumsum(weights := batch.column("_w").to_numpy()) + (total or 0)
        return [pa.array(sums - weights)], int(sums[-1])

    weighted = df.withColumn("_w", F.coalesce(F.col(weight).cast("bigint"), F.lit(0).cast("bigint")) if weight else F.lit(1).cast("bigint"))
    ranged = ordered_scan(weighted, order_cols, [T.StructField("_local", T.LongType())], step, n_parts)
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_total"))
    # One row per range: a window over it is tiny.
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_range", "_offset")
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_row", "_w", "_local", "_offset"))


def rank_index(df: DataFrame, order_cols: list[str], name: str = "index",
               n_parts: int | None = None) -> DataFrame:
    """0-based index of each row in ``order_cols`` order (nulls last): the number of rows
    sorting strictly before it, so rows equal on every order column share an index and
    the indexes keep gaps."""
    counted = df.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)]).agg(
        F.count(F.lit(1)).alias("_dup"))
    keys = [f"_k{i}" for i in range(len(order_cols))]
    indexed = rows_before(counted, keys, weight="_dup", name=name, n_parts=n_parts).drop("_dup")
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(order_cols, keys)]
    return df.join(indexed, cond, "inner").select(*df.columns, name)


def fill_down(df: DataFrame, col: str, order_cols: list[str], out: str | None = None,
              n_parts: int | None = None) -> DataFrame:
    """Replace each null of ``col`` with the nearest earlier non-null value in
    ``order_cols`` order; a null with no earlier value stays null. Among rows that tie on
    ``order_cols``, non-null values come first.

    Rows that tie in everything are spread over several ranges, so that a key repeated on
    many rows cannot overload one."""
    out = out or col

    def step(batch, last):
        filled = pc.fill_null_forward(batch.column(col))
        if last is not None and last.is_valid:
            filled = pc.fill_null(filled, last)  # those at the start of the batch
        return [filled], filled[-1]

    kept = [*dict.fromkeys([*df.columns, out])]
    ranged = ordered_scan(df.withColumn("_tie", F.rand(7)), [*order_cols, col, "_tie"],
                          [T.StructField("_filled", df.schema[col].dataType)], step, n_parts)
    # One row per range with its last value (null when it has none).
    lasts = ranged.groupBy("_range").agg(F.max(F.struct("_row", "_filled")).alias("_last"))
    incoming = lasts.withColumn("_carry", F.last("_last._filled", ignorenulls=True).over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).select("_range", "_carry")
    return ranged.join(F.broadcast(incoming), "_range").withColumn(out, F.coalesce("_filled", "_carry")).select(kept)


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep the first whole row per key in ``order_cols`` order (ascending, nulls last);
    null keys are equal to each other.

    Implemented as a min over a struct so that partial aggregation collapses hot keys
    before the shuffle, instead of a window that sorts every row of a key in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order_fields = []
    for i, c in enumerate(order_cols):
        order_fields += [F.col(c).isNull().alias(f"_o{i}n"), F.col(c).alias(f"_o{i}")]
    packed = F.struct(*order_fields, F.struct(*[F.col(c) for c in others]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*df.columns)


def previous_row(df: DataFrame, order_cols: list[str], value_cols: list[str], prefix: str = "prev_",
                 n_parts: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``value_cols``: its value on the previous row in
    ``order_cols`` order (ascending, nulls last), null on the first row. Rows must be
    unique on ``order_cols``.

    The first row of a range takes the last row of the nearest earlier non-empty range from
    a table with one row per range."""
    def step(batch, last):
        columns = [batch.column(c) for c in value_cols]
        last = last or [pa.scalar(None, c.type) for c in columns]
        return [pa.concat_arrays([pa.array([v.as_py()], c.type), c[:-1]]) for v, c in zip(last, columns)], [c[-1] for c in columns]

    ranged = ordered_scan(df, order_cols, [T.StructField(f"_lag_{c}", df.schema[c].dataType) for c in value_cols], step, n_parts)
    lasts = ranged.groupBy("_range").agg(
        F.max(F.struct(F.col("_row"), *[F.col(c).alias(f"_v{i}") for i, c in enumerate(value_cols)])).alias("_last"))
    incoming = lasts.withColumn("_carry", F.lag("_last").over(Window.orderBy("_range"))).select("_range", "_carry")
    return ranged.join(F.broadcast(incoming), "_range").select(*df.columns, *[
        F.when(F.col("_row") == 0, F.col(f"_carry._v{i}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
        for i, c in enumerate(value_cols)])
