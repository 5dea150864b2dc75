"""Cleaning recipes given as data: a list of steps on one column each.

Most steps change cells. Such a step has a ``column``, a ``change`` (a name in ``CHANGES``), for some changes an
``argument``, and optionally ``where``: the rows whose cell matches a ``pattern`` (any
case, anywhere in the text), is one of ``values``, or is ``blank`` (null or empty). All
steps are per-row expressions, so a recipe runs as one pass whatever its length.

Other steps reshape the table; they are named by ``step``: ``split_rows`` and
``split_columns`` (at a mark), ``fill_down``, ``rename`` and ``remove_blank_rows``.
``reshape`` runs recipes that have any. It plans as few passes as there can be: steps that
look at one row at a time share a pass, and only those that depend on the order of rows
start another.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions.parse import to_long, us_or_iso_date
from sanitas.functions.text import collapse_ws, strip_ws
from sanitas.operators.filters import facet_list, facet_regex
from sanitas.operators.ordered import fill_down
from sanitas.operators.reshape import remove_rows, split_to_columns, split_to_rows, transform_cells
from sanitas.session import cut_lineage

# What a step can do to a cell; cells that a conversion doesn't accept become null.
CHANGES = {
    "to_null": lambda cell, _: F.nullif(cell, cell),
    "to_number": lambda cell, _: to_long(cell.cast("string")),
    "to_date": lambda cell, _: us_or_iso_date(cell),
    "to_date_time_text": lambda cell, _: F.date_format(cell, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    "to_upper_case": lambda cell, _: F.upper(cell),
    "trim": lambda cell, _: strip_ws(cell),
    "collapse_spaces": lambda cell, _: collapse_ws(cell),
    "keep_before": lambda cell, mark: F.substring_index(cell, mark, 1),
    "set_to": lambda _, value: F.lit(value),
}


def read_recipe(name: str) -> list[dict]:
    """One of the recipes that come with the library."""
    return json.loads((resources.files("sanitas") / "recipes" / f"{name}.json").read_text(encoding="utf-8"))


def _selected(cell: Column, where: dict | None) -> Column:
    if not where:
        return F.lit(True)
    if "pattern" in where:
        return F.coalesce(facet_regex(cell, where["pattern"]), F.lit(False))
    return facet_list(cell, where.get("values", []), where.get("blank", False))


def replay(df: DataFrame, steps: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Apply the steps in order, each to the result of the one before. Returns the cleaned
    table and a log with, per step, the rows selected, the cells that became null and the
    cells that hold a value afterwards."""
    out, log = df, []
    for no, step in enumerate(steps, 1):
        name, change = step["column"], CHANGES[step["change"]]
        selected, had, has = f"_selected_{no}", f"_had_{no}", f"_has_{no}"
        out = out.withColumns({selected: _selected(F.col(name), step.get("where")), had: F.col(name).isNotNull()})
        out = transform_cells(out, name, lambda cell: change(cell, step.get("argument")),
                              F.col(selected) if step.get("where") else None)
        out = out.withColumn(has, F.col(name).isNotNull())
        log.append(F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("column_name"),
                            F.count_if(selected).alias("n_selected"),
                            F.count_if(F.col(had) & ~F.col(has)).alias("n_nulled"), F.count_if(has).alias("n_values")))
    return out.select(df.columns), out.agg(F.array(*log).alias("steps")).select(F.inline("steps"))


#: Changes that give a column another type; they don't count as changes of its text.
_TYPING = {"to_number", "to_date"}


class _Pass:
    """Steps that run together. For each step a column notes whether a row was there after it
    and whether it changed the row; removed rows stay until the pass is done, to be counted."""

    def __init__(self, rows: DataFrame, columns: list[str], order: list[str]):
        self.rows, self.columns, self.order, self.notes = rows.withColumn("_there", F.lit(True)), columns, order, []

    def note(self, no: int, changed: Column) -> None:
        note = F.struct("_there", (F.col("_there") & F.coalesce(changed, F.lit(False))).alias("changed"))
        self.rows = self.rows.withColumn(f"_note_{no}", note)
        self.notes.append(f"_note_{no}")

    def run(self, no: int, step: dict) -> None:
        name, kind, cell = step["column"], step.get("step", "change"), F.col(step["column"])
        if kind == "change":
            new = CHANGES[step["change"]](cell, step.get("argument"))
            new = F.when(_selected(cell, step["where"]), new).otherwise(cell) if step.get("where") else new
            self.note(no, F.lit(False) if step["change"] in _TYPING else ~cell.eqNullSafe(new))
            self.rows = self.rows.withColumn(name, new)
        elif kind == "rename":
            self.note(no, F.lit(False))
            self.rows = self.rows.withColumnRenamed(name, step["to"])
            self.columns = [step["to"] if c == name else c for c in self.columns]
        elif kind == "split_columns":
            self.note(no, F.instr(cell, step["at"]) > 0)
            self.rows = split_to_columns(self.rows, name, step["at"], step["into"])
            self.columns = [c for old in self.columns for c in (step["into"] if old == name else [old])]
        elif kind == "split_rows":
            place = f"_place_{no}"
            rows = split_to_rows(self.rows, name, step["at"], position=place).withColumn(place, F.coalesce(place, F.lit(1)))
            # A row's other cells, and what was noted of it, stay with the first piece.
            first, nothing = F.col(place) == 1, F.struct(F.lit(False).alias("_there"), F.lit(False).alias("changed"))
            rows = rows.withColumns({c: F.when(first, F.col(c)) for c in self.columns if c != name})
            self.rows = rows.withColumns({c: F.when(first, F.col(c)).otherwise(nothing) for c in self.notes})
            self.order = [*self.order, place]
            self.note(no, ~first)
        elif kind == "remove_blank_rows":
            blank = F.coalesce(strip_ws(cell.cast("string")) == "", F.lit(True))
            self.note(no, blank)
            self.rows = self.rows.withColumn("_there", F.col("_there") & ~blank).withColumn(
                f"_note_{no}", F.struct("_there", F.col(f"_note_{no}.changed")))
        else:
            raise ValueError(f"unknown step: {kind}")

    def done(self) -> tuple[DataFrame, DataFrame]:
        """The rows after all steps, as a written table, and the log."""
        written = cut_lineage(self.rows, "recipe")
        log = F.array(*[F.struct(F.lit(int(n.removeprefix("_note_"))).alias("step_no"), F.count_if(F.col(n)["_there"]).alias("n_rows"),
                                 F.count_if(F.col(n)["changed"]).alias("n_changed")) for n in self.notes])
        return remove_rows(written, ~F.col("_there")).select(*self.columns, *self.order), written.agg(log.alias("steps")).select(F.inline("steps"))


def reshape(df: DataFrame, steps: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Apply steps that may reshape the table, each to the result of the one before. Returns
    the table, and a log with the rows after each step (n_rows) and n_changed: the rows it
    added or removed, the cells it filled or changed, or those that had its mark.

    Rows that a split adds have only their piece; the row of a null cell stays as it is."""
    current, logs = _Pass(df.withColumn("_place", F.monotonically_increasing_id()), df.columns, ["_place"]), []
    for no, step in enumerate(steps, 1):
        if step.get("step") != "fill_down":
            current.run(no, step)
            continue
        name, columns, order = step["column"], current.columns, current.order
        if current.notes:
            rows, log = current.done()
            logs.append(log)
        else:
            rows = cut_lineage(current.rows.drop("_there"), "recipe")
        current = _Pass(fill_down(rows, name, order, out="_filled"), columns, order)
        current.note(no, F.col(name).isNull() & F.col("_filled").isNotNull())
        current.rows = current.rows.withColumn(name, F.col("_filled")).drop("_filled")
    rows, log = current.done()
    return rows.select(current.columns), reduce(DataFrame.unionByName, [*logs, log])
