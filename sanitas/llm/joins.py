"""Joins between a large table and per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.session import cut_lineage

#: Values that a broadcast side may hold in all; at 10 to 16 bytes a value, about 50 MB.
BROADCAST_VALUES = 4_000_000
#: Bits that mark which keys a side has, where it is too large to broadcast: 32 MB.
MARKS = 1 << 28


def join_checked(big: DataFrame, side: DataFrame, on: list[str], how: str, values: Column | None = None) -> DataFrame:
    """Join ``side`` to ``big`` (``how``: inner, left or left_anti) and move as little of
    ``big`` as possible.

    ``values`` counts what a row of ``side`` holds (1 by default). Up to
    ``BROADCAST_VALUES`` of them in all ``side`` is broadcast and ``big`` stays where it is.
    Beyond that only the marks of its keys are broadcast, and the rows of ``big`` that
    have a marked key are shuffled to it; the others have no partner. ``side`` should be a
    written table, since it is read several times."""
    held = side.agg(F.coalesce(F.sum(F.lit(1) if values is None else values + 1), F.lit(0))).first()[0]
    if held <= BROADCAST_VALUES:
        return big.join(F.broadcast(side), on, how)
    marked, unmarked = _by_mark(big, side, on)
    joined = marked.join(side, on, how)
    return joined if how == "inner" else joined.unionByName(unmarked, allowMissingColumns=True)


def _by_mark(big: DataFrame, side: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``big`` whose keys ``side`` may have, and those whose keys it hasn't."""
    mark = F.pmod(F.xxhash64(*on), F.lit(MARKS))
    marks = side.select(mark.alias("_mark")).groupBy(F.bitmap_bucket_number("_mark").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_mark")).alias("_bits"))
    marks = cut_lineage(marks, "marks")
    found = big.withColumn("_mark", mark).withColumn("_bucket", F.bitmap_bucket_number("_mark")).join(F.broadcast(marks), "_bucket", "left")
    # The byte that holds the mark, as a number, and in it the mark's bit.
    bit = F.expr("conv(hex(substring(_bits, cast(bitmap_bit_position(_mark) div 8 as int) + 1, 1)), 16, 10)").cast("int")
    bit = F.call_function("shiftright", bit, F.expr("cast(bitmap_bit_position(_mark) % 8 as int)")).bitwiseAND(1)
    is_marked = F.coalesce(bit == 1, F.lit(False))
    return found.where(is_marked).select(*big.columns), found.where(~is_marked).select(*big.columns)


def recurring(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The values of ``keys`` that more than one row has. They are written, so that a join
    to them reads two plain shuffles, of which Spark can split the partitions of a value
    that very many rows have."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return cut_lineage(counted.where("_rows > 1").select(*keys), "recurring")
