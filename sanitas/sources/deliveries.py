"""Header CSV deliveries of records, landed in one typed table by position.

Deliveries of different origin name their columns differently, write whole numbers as
``60601.0`` and hold damaged records, so fields are taken by position as text, and typed
here. A delivery is parsed once into a staged table; its good records are then appended to
the landed table and the others to the quarantine, with their text and the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.functions.parse import blank_to_null
from sanitas.sources.csv import read_csv_typed
from sanitas.sources.landing import land
from sanitas.sources.store import create_if_absent, table_exists

# Text columns in which some deliveries write whole numbers with a decimal part.
NUMBER_TEXT_COLUMNS = ["license_no", "zip"]
RECORD = "_record"


@dataclass
class Delivery:
    read: int
    landed: int
    quarantined: int


def land_delivery(spark: SparkSession, csv_path: str, delivery: int, schema: T.StructType, required: list[str], root: str) -> Delivery:
    """Add one delivery to the tables under ``root``; if it was landed before, nothing
    changes. Empty fields become null, all other text stays as it is, but for the final
    ``.0`` of whole numbers in license numbers and zips."""
    landed_path, bad_path, staged_path = (f"{root}/{part}/delivery={delivery}" for part in ("landed", "quarantine", "staged"))
    # The landed part is written last, so a run that stopped before is taken up again.
    if not table_exists(spark, landed_path):
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        create_if_absent(read_csv_typed(spark, csv_path, text, corrupt_column=RECORD), staged_path)
        staged = spark.read.parquet(staged_path)
        fields = staged.where(F.col(RECORD).isNull()).select(*[
            blank_to_null(F.regexp_replace(f.name, r"^([0-9]+)\.0\z", "$1") if f.name in NUMBER_TEXT_COLUMNS
                          else F.col(f.name)).alias(f.name) for f in schema.fields])
        typed = land(fields, schema, required)
        damaged = staged.where(F.col(RECORD).isNotNull()).select(F.col(RECORD).alias("record"), F.lit("wrong number of fields").alias("reason"))
        unfit = typed.quarantine.select(F.to_csv(F.struct(*schema.names)).alias("record"), "reason")
        create_if_absent(damaged.unionByName(unfit), bad_path)
        create_if_absent(typed.rows, landed_path)
    return Delivery(*[spark.read.parquet(p).count() for p in (staged_path, landed_path, bad_path)])


def landed_records(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The good records of all deliveries, with the number of their delivery."""
    full = T.StructType([*schema.fields, T.StructField("delivery", T.IntegerType())])
    return spark.read.schema(full).parquet(f"{root}/landed").select("delivery", *schema.names)
