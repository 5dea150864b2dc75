"""Reshaping and cell-level cleaning steps, each a narrow per-row transformation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally (``split`` takes a regex)."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_to_rows(df: DataFrame, col: str, sep: str, position: str | None = None) -> DataFrame:
    """One row per piece of ``col`` split at every literal ``sep``; a null cell keeps its
    row with a null piece. ``position`` names an optional 1-based piece number column."""
    parts = F.split(F.col(col), _literal_pattern(sep), -1)
    others = [c for c in df.columns if c != col]
    if position:
        return df.select(*others, F.posexplode_outer(parts).alias("_pos", col)).withColumn(
            position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*others, F.explode_outer(parts).alias(col))


def split_to_columns(df: DataFrame, col: str, sep: str, names: list[str], types: list[str] | None = None,
                     keep_source: bool = False) -> DataFrame:
    """Split ``col`` at its first ``len(names) - 1`` occurrences of the literal ``sep``
    into the named columns, cast to ``types`` (a failed cast gives null); missing pieces
    are null."""
    parts = F.split(F.col(col), _literal_pattern(sep), len(names))
    out = df
    for i, name in enumerate(names):
        piece = F.get(parts, i)
        if types and types[i] and types[i] != "string":
            piece = piece.try_cast(types[i])
        out = out.withColumn(name, piece)
    return out if keep_source or col in names else out.drop(col)


def transform_cells(df: DataFrame, col: str, fn: Callable[[Column], Column], facet: Column | None = None) -> DataFrame:
    """Rewrite ``col`` with ``fn`` on the rows the facet selects (all rows without one).
    Where ``fn`` gives null, the cell becomes null."""
    new = fn(F.col(col))
    return df.withColumn(col, new if facet is None else F.when(facet, new).otherwise(F.col(col)))


def remove_rows(df: DataFrame, facet: Column) -> DataFrame:
    """Delete the rows the facet selects; rows where it is null stay."""
    return df.where(~F.coalesce(facet, F.lit(False)))
