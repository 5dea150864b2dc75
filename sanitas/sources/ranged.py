"""Sets of tables that are stored by ranges of a key, so that an update rewrites only the
ranges it touches.

The key of a table is a whole number; range r holds the keys from r * width on. Each range
lies in one folder. A commit record lists the folders of all ranges of all tables: an
update writes the touched ranges anew, with what it changes in them, and then a record that
names the new folders beside the untouched old ones. Readers see either the whole update or
nothing of it. Folders that no record needs any more stay until an operator removes them.

In a range that is written anew, the rows that stay are copied by the tasks that read them;
only new rows are shuffled. That leaves one more file in the range with each update, so now
and then all rows are shuffled, to put them together again.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.sources.store import commit, current_version, new_version

#: Rows that a range has when a table is first written, if keys are spread evenly.
RANGE_ROWS = 500_000
#: Tables that are written at the same time.
AT_ONCE = 4
#: Files that the written ranges may have on average before their rows are put together again.
RANGE_FILES = 64
#: Keys that are sent to each task that looks for their rows, about 100 MB. If there are more,
#: the rows are shuffled.
SENT_KEYS = 4_000_000
_WIDEST = (1 << 63) - 1


def _few(keys: DataFrame) -> bool:
    return keys.count() <= SENT_KEYS


class RangedTables:
    """The tables under ``root``. ``keys`` gives each table's key as a SQL expression of its
    columns. Rows with equal keys are replaced together; null counts as 0."""

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], range_rows: int = RANGE_ROWS):
        self.spark, self.root, self.range_rows = spark, root.rstrip("/"), range_rows
        self.keys = {name: f"coalesce(cast({key} AS bigint), 0)" for name, key in keys.items()}
        record = current_version(spark, self.root)
        self.meta = record or {}
        self.tables = json.loads(record["tables"]) if record else {}

    def keys_of(self, name: str, rows: DataFrame) -> DataFrame:
        """The distinct keys (column key) that ``rows`` have in table ``name``."""
        return rows.select(F.expr(self.keys[name]).alias("key")).distinct()

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Table ``name``, or only the ranges that keys of ``near`` fall in."""
        table = self.tables[name]
        wanted = table["ranges"] if near is None else self._ranges(table, near) & table["ranges"].keys()
        schema = T.StructType.fromJson(table["schema"])
        folders = [table["ranges"][r] for r in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def rows(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows of table ``name`` whose key is among ``keys``."""
        return self._joined(name, self.read(name, keys), keys, "left_semi")

    def without(self, name: str, keys: DataFrame, near: DataFrame | None = None) -> DataFrame:
        """The other rows."""
        return self._joined(name, self.read(name, near), keys, "left_anti")

    def _joined(self, name: str, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("key").alias("_key"))
        keys = F.broadcast(keys) if _few(keys) else keys
        return rows.withColumn("_key", F.expr(self.keys[name])).join(keys, "_key", how).select(rows.columns)

    def _ranges(self, table: dict, keys: DataFrame) -> set[str]:
        found = keys.select(F.expr(f"key div {table['width']}").alias("r")).distinct()
        return {str(r["r"]) for r in found.collect()}  # far fewer than rows

    def _written(self, name: str, version: str, rows: DataFrame | None, width: int, placed: DataFrame | None = None) -> dict[str, str]:
        """Write rows by range; gives the folder of each range that has any. Rows of ``placed``
        are written by the tasks that have them, each of which has few ranges."""
        folder = f"{self.root}/parts/{version}/{name}"
        by_range = lambda df: df.withColumn("_range", F.expr(f"{self.keys[name]} div {width}"))
        parts = [by_range(placed)] if placed is not None else []
        parts += [by_range(rows).hint("rebalance", "_range")] if rows is not None else []
        ranged = reduce(DataFrame.unionByName, parts)
        ranged.write.partitionBy("_range").parquet(folder)
        schema = ranged.schema
        written = self.spark.read.schema(schema).parquet(folder).select("_range").distinct().collect()
        return {str(r["_range"]): f"{folder}/_range={r['_range']}" for r in written}

    def create(self, tables: dict[str, DataFrame], meta: dict | None = None, placed: tuple[str, ...] = ()) -> None:
        """Store whole tables and make them current. The rows of those named in ``placed`` were
        repartitioned by ranges of their key, so they aren't shuffled again."""
        version, widths = new_version(), {}
        for name, rows in tables.items():  # tables with the same key have the same ranges
            if self.keys[name] not in widths:
                key = F.expr(self.keys[name])
                n, low, high = rows.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
                width = ceil((high - low + 1) / max(1, n // self.range_rows)) if n else _WIDEST
                widths[self.keys[name]] = min(width, _WIDEST)

        def stored(item: tuple[str, DataFrame]) -> tuple[str, dict]:
            name, rows = item
            width = widths[self.keys[name]]
            ranges = self._written(name, version, *((None, width, rows) if name in placed else (rows, width)))
            return name, {"width": width, "schema": json.loads(rows.schema.json()), "ranges": ranges}

        with ThreadPoolExecutor(AT_ONCE) as pool:
            self.tables |= dict(pool.map(stored, tables.items()))
        self._commit(version, meta)

    def replace(self, changes: dict[str, tuple[DataFrame, DataFrame]], meta: dict | None = None) -> None:
        """For each table, put new rows in the place of all rows with certain keys (column
        key): ``changes`` has both. Only ranges with such keys are written. Both are read more
        than once, so they should be written tables."""
        version = new_version()

        def updated(item: tuple[str, tuple[DataFrame, DataFrame]]) -> tuple[str, dict]:
            name, (rows, keys) = item
            table, columns = self.tables[name], [f["name"] for f in self.tables[name]["schema"]["fields"]]
            touched = keys.select("key").union(self.keys_of(name, rows))
            ranges = self._ranges(table, touched)
            if not ranges:
                return name, table
            rows, stay = rows.select(columns), self.without(name, keys, near=touched)
            if len(stay.inputFiles()) > RANGE_FILES * len(ranges) or not _few(keys):
                rows, stay = stay.unionByName(rows), None
            others = {r: folder for r, folder in table["ranges"].items() if r not in ranges}
            return name, table | {"ranges": others | self._written(name, version, rows, table["width"], stay)}

        with ThreadPoolExecutor(AT_ONCE) as pool:
            tables = self.tables | dict(pool.map(updated, changes.items()))
        if tables != self.tables:
            self.tables = tables
            self._commit(version, meta)

    def _commit(self, version: str, meta: dict | None) -> None:
        record = {k: v for k, v in self.meta.items() if k not in ("version", "tables")} | (meta or {})
        commit(self.spark, self.root, version, record | {"tables": json.dumps(self.tables)})
        self.meta = record | {"version": version}
