"""Discovery of the columns that determine others on nearly all rows.

A determinant is wrong on the fewest rows that would have to go for equal determinants to
have equal values. More columns in it never make it wrong on more rows. So a set that
fails rules out all its subsets, and one that holds rules out all larger sets, as these
are not minimal. The search closes in from both ends: each pass over the rows measures the
smallest and the largest sets that are still open.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import cut_lineage

#: The number of column sets doubles with each column.
MAX_COLUMNS = 16
#: Rows are dealt by a column only if its commonest value has at most this share of them.
MAX_SHARE = 0.02
#: Rows that a task compares, each counted once per determinant and column.
TASK_ROWS = 1_000_000


def spread_columns(rows: DataFrame, columns: list[str]) -> list[str]:
    """The columns in which no value is on more than ``MAX_SHARE`` of the rows, most even first."""
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).isNull().alias("missing"), F.xxhash64(c).alias("value"))
                                             for i, c in enumerate(columns)])).alias("v")).select("v.*")
    counts = values.groupBy("i", "missing", "value").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("i").agg(F.sum("n").alias("total"), F.coalesce(F.max(F.when(~F.col("missing"), F.col("n"))), F.lit(0)).alias("most"))
    return [columns[r["i"]] for r in sorted(most.collect(), key=lambda r: (r["most"], r["i"])) if r["most"] <= MAX_SHARE * r["total"]]


def count_violating(rows: DataFrame, columns: list[str], weight: str, pairs: list[tuple[int, int]],
                    spread: list[str], n_rows: int) -> dict[tuple[int, int], int]:
    """For each pair of a determinant and a column, both as bits over ``columns``: how many
    rows must go so that the determinant determines the column. Rows with a null in either
    take no part; each of the ``n_rows`` rows counts ``weight`` times.

    Rows that agree in a determinant agree in each of its columns. So the rows are dealt once
    by a column of ``spread``, and all determinants with that column are compared where the
    rows lie. For determinants without one, rows are dealt by the determined column: its
    values are counted there, and only the combined counts are shuffled, so a common value
    costs no more than a rare one."""
    if not pairs:
        return {}
    bits = {c: 1 << i for i, c in enumerate(columns)}
    dealt: dict[tuple[str | None, str | None], list[tuple[int, int]]] = {}
    for x, y in pairs:
        within = next((c for c in spread if x & bits[c]), None)
        dealt.setdefault((within, None if within else next((c for c in spread if y == bits[c]), None)), []).append((x, y))

    def measured(within: str | None, determined: str | None, pairs: list[tuple[int, int]]) -> DataFrame:
        used = reduce(or_, [x | y for x, y in pairs])
        nulls = reduce(add, [F.when(F.col(c).isNull(), bit).otherwise(0) for c, bit in bits.items() if used & bit])
        part = lambda which: [F.when(F.col(which).bitwiseAND(bit) != 0, F.col(c)) for c, bit in bits.items() if used & bit]
        tested = rows
        if by := within or determined:
            n_parts = ceil(n_rows * len(pairs) / TASK_ROWS) or 1
            tested = rows.where(F.col(by).isNotNull()).withColumn("_by", F.xxhash64(by)).repartition(n_parts, "_by")
        pair = F.explode(F.expr(f"array({','.join(f'struct({x} AS x, {y} AS y)' for x, y in pairs)})")).alias("_pair")
        tested = tested.select("*", nulls.alias("_nulls"), pair).withColumns({"_x": F.col("_pair.x"), "_y": F.col("_pair.y")})
        tested = tested.where(F.col("_nulls").bitwiseAND(F.col("_x").bitwiseOR(F.col("_y"))) == 0)
        # Determinants are compared by 128-bit hashes. The hash skips nulls. Within a pair
        # these are always the columns outside it.
        values = tested.groupBy("_x", "_y", (F.col("_by") if within else F.xxhash64(*part("_x"))).alias("_a"),
                                F.xxhash64(F.lit(1), *part("_x")).alias("_b"),
                                (F.col("_by") if determined else F.xxhash64(*part("_y"))).alias("_value")).agg(F.sum(weight).alias("_n"))
        groups = values.groupBy("_x", "_y", "_a", "_b").agg((F.sum("_n") - F.max("_n")).alias("_n"))
        return groups.groupBy("_x", "_y").agg(F.sum("_n").alias("_n"))

    counts = reduce(DataFrame.unionByName, [measured(*by, those) for by, those in dealt.items()]).collect()
    return dict.fromkeys(pairs, 0) | {(r["_x"], r["_y"]): r["_n"] for r in counts}


def discover_dependencies(rows: DataFrame, percent: int = 2) -> DataFrame:
    """The minimal determinants of each column of ``rows``: determinant (column names in
    table order, joined by commas; empty for a column that is nearly constant),
    column_name and n_violating, at most ``percent`` of all rows.

    Repeated rows count, nulls don't take part in a comparison. In an empty table every
    column is constant."""
    columns = rows.columns
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"choose at most {MAX_COLUMNS} columns to compare")
    counted = cut_lineage(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")), "dependencies")
    total, n_rows = counted.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count(F.lit(1))).first()
    spread = spread_columns(counted, columns)

    still_open = {(x, 1 << i) for i in range(len(columns)) for x in range(1 << len(columns)) if not x >> i & 1}
    held: dict[tuple[int, int], int] = {}
    while still_open:
        sizes = {x.bit_count() for x, _ in still_open}
        now = sorted(p for p in still_open if p[0].bit_count() in (min(sizes), max(sizes)))
        still_open.difference_update(now)
        for (x, y), n in count_violating(counted, columns, "_rows", now, spread, n_rows).items():
            if 100 * n <= percent * total:
                held[x, y] = n
                still_open = {p for p in still_open if p[1] != y or p[0] & x != x}
            else:
                still_open = {p for p in still_open if p[1] != y or p[0] | x != x}
    # A large set that holds may have been measured before a smaller one in it.
    minimal = [(x, y, n) for (x, y), n in held.items() if not any(b == y and a != x and a & x == a for a, b in held)]
    names = lambda bits: ",".join(c for i, c in enumerate(columns) if bits >> i & 1)
    return rows.sparkSession.createDataFrame([(names(x), names(y), n) for x, y, n in minimal],
                                             "determinant string, column_name string, n_violating bigint")
