"""Landing a source under a declared schema, with a quarantine for rows that do not fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Landed:
    rows: DataFrame          # rows that fit the schema, cast to it
    quarantine: DataFrame    # offending rows as text, with a reason


def _fits(col: Column, target: T.DataType, source: T.DataType) -> Column:
    if source == target:
        return F.lit(True)
    return col.isNull() | col.try_cast(target).isNotNull()


def land(df: DataFrame, schema: T.StructType, required: list[str]) -> Landed:
    """Cast ``df`` to ``schema`` by name; rows with a null required column or a value that
    cannot take its declared type go to the quarantine with the reasons.

    Values are never trimmed, recased or otherwise changed: a string column stays
    byte-for-byte as read, and a cast is only applied when the source type differs.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in source]
    if missing:
        raise ValueError(f"source lacks declared columns: {missing}")
    reasons = []
    for name in required:
        reasons.append(F.when(F.col(name).isNull(), F.lit(f"{name} is null")))
    for field in schema.fields:
        reasons.append(F.when(~_fits(F.col(field.name), field.dataType, source[field.name]),
                              F.lit(f"{field.name} is not {field.dataType.simpleString()}")))
    checked = df.withColumn("_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    good = checked.where(F.size("_reasons") == 0).select(*[
        (F.col(f.name) if source[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields])
    bad = checked.where(F.size("_reasons") > 0).select(
        *[F.col(f.name).cast("string").alias(f.name) for f in schema.fields],
        F.array_join("_reasons", "; ").alias("reason"))
    return Landed(good, bad)
