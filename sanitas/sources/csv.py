"""Header CSV hand-off: lossless writing, typed reading, exploratory inference, landing.

CSV is only used at the edges. Values may hold commas, double quotes, newlines, tabs and
outer spaces, so files are written with every value quoted when needed, doubled quotes
as the escape, and whitespace trimming switched off; reading uses ``multiLine`` so that
quoted newlines survive. A multi-line file is read by one task, which is why the writer
starts a new file after ``FILE_RECORDS`` records and callers land CSV as Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Records in one file, at most.
FILE_RECORDS = 10_000

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder without an index column and without trimming."""
    # Doubles are written with the shortest text that reads back to the same value.
    out = df.select(*[
        F.when(F.col(f.name).isNull(), F.lit(None).cast("string"))
         .otherwise(F.col(f.name).cast("string")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS, maxRecordsPerFile=FILE_RECORDS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   corrupt_column: str | None = None) -> DataFrame:
    """Read a header CSV into a declared schema, matching columns by position.

    With ``corrupt_column`` set, rows that do not fit the schema keep their raw text in
    that column instead of failing the read.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("enforceSchema", "true")
    if corrupt_column:
        schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, string_columns: list[str] | None = None) -> DataFrame:
    """Read a header CSV inferring column types, optionally keeping some columns as text.

    Inference is for exploration; it reads the data once to guess the types. Columns
    listed in ``string_columns`` (such as license numbers and zips, where a numeric guess
    would drop leading zeros) are then re-read as text.
    """
    inferred = spark.read.options(**_READ_OPTIONS).option("inferSchema", "true").csv(path)
    if not string_columns:
        return inferred
    fields = [T.StructField(f.name, T.StringType(), True) if f.name in string_columns else f
              for f in inferred.schema.fields]
    return read_csv_typed(spark, path, T.StructType(fields))
