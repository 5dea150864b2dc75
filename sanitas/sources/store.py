"""Writing tables: overwrite, create-if-absent, insert, and all-or-nothing publishing.

Parquet folders have no multi-table transaction, so a published set of tables is written
into a fresh version folder first, and a one-row commit record is appended to the set's
log only after every table is complete. Readers follow the newest commit record, so they
see either the previous complete version or the new one, never a mix. Nothing is ever
deleted: old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete table was written at ``path``: Spark writes the ``_SUCCESS``
    marker only after every file of the write has been committed."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except Exception:
        return False


def overwrite(df: DataFrame, path: str) -> None:
    """Create or replace a table."""
    df.write.mode("overwrite").parquet(path)


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Store a result unless the table already exists; returns whether it was written."""
    if table_exists(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(path)
    return True


def insert_into(df: DataFrame, path: str) -> None:
    """Append rows, matching the existing table's columns by position."""
    spark = df.sparkSession
    if table_exists(spark, path):
        target = spark.read.parquet(path).schema
        df = df.select(*[F.col(src).cast(field.dataType).alias(field.name)
                         for src, field in zip(df.columns, target.fields)])
    df.write.mode("append").parquet(path)


def publish(tables: dict[str, DataFrame], root: str, meta: dict | None = None) -> str:
    """Write every table into a fresh version folder, then commit the version.

    Returns the version folder. If any write fails, no commit record is written and
    readers keep seeing the previous version.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    version = new_version()
    folder = f"{root.rstrip('/')}/versions/{version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    commit(spark, root, version, {"tables": ",".join(sorted(tables))} | (meta or {}))
    return folder


def new_version() -> str:
    """A name that sorts after those of earlier versions."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def commit(spark: SparkSession, root: str, version: str, record: dict) -> None:
    """Make ``version`` the current one of the set under ``root``."""
    row = {"version": version} | {key: str(value) for key, value in record.items()}
    spark.createDataFrame([row]).coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_log/{version}")


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The newest commit record of a published set, or None before the first commit."""
    try:
        log = spark.read.json(f"{root.rstrip('/')}/_log/*")
    except Exception:
        return None
    rows = log.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the current version of a published set."""
    record = current_version(spark, root)
    if record is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{record['version']}/{name}")
