"""Declared schemas and readers for the inspection tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# The published export: 17 columns, in this order.
RAW_COLUMNS = [
    "inspection_id", "dba_name", "aka_name", "license_no", "facility_type", "risk",
    "address", "city", "state", "zip", "inspection_date", "inspection_type", "results",
    "violations", "latitude", "longitude", "location",
]

_DOUBLE_COLUMNS = {"latitude", "longitude"}

RAW_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name == "inspection_id"
                  else T.DoubleType() if name in _DOUBLE_COLUMNS else T.StringType(), True)
    for name in RAW_COLUMNS
])

# Licensee-location staging columns (one row per inspection record).
LICENSEE_COLUMNS = [
    "inspection_id", "dba_name", "aka_name", "license_no", "facility_type",
    "address", "city", "state", "zip", "latitude", "longitude",
]

# Inspection staging columns.
INSPECTION_COLUMNS = [
    "inspection_id", "license_no", "risk", "inspection_date", "inspection_type", "results",
]

PACKED_VIOLATION_COLUMNS = ["inspection_id", "violations"]

ADDRESS_KEY = ["address", "city", "state", "zip"]

# The seven licensee attributes that must agree for a license to be normalized.
LICENSEE_ATTRIBUTES = ["dba_name", "aka_name", "facility_type", "address", "city", "state", "zip"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with its columns in declared order."""
    return read_table(spark, data_dir, "food_inspections").select(*RAW_COLUMNS)
