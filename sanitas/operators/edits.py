"""Ordered, frequency-gated edit rules.

A rule table has the columns ``step_no, column_name, from_value, to_value, gate_column,
gate_min, gate_max``. Steps run in ascending order, each seeing the previous result; the
rules of one step act at the same time. A rule with a gate column applies only to rows
whose value in that column occurs ``n`` times in the whole table as it stands before the
step, with ``gate_min <= n < gate_max`` (nulls form one group).

Counting the gate column once per step over the whole table would cost a full
aggregation and a join per step. Instead, when a gate column is edited only by rules
gated on itself (or ungated), every row with the same original value follows the same
path, so the counts of every step are replayed on the small table of distinct original
values and joined back once. Other gate columns are recounted over the table, but only
when they changed since the last count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _count_column(step: int, gate: str) -> str:
    return f"_n_{step}_{gate}"


def _rules_by_value(rules: DataFrame) -> DataFrame:
    """One row per step, column and from_value with all of its rules, by rule_id, so that
    several rules for one value never duplicate rows."""
    rule = F.struct(F.col("rule_id").cast("bigint").alias("rule_id"), "to_value", "gate_column", "gate_min", "gate_max")
    return rules.groupBy("step_no", "column_name", "from_value").agg(F.array_sort(F.collect_set(rule)).alias("_rules"))


TRACE_TYPE = "array<struct<rule_id:bigint,applied:boolean>>"


def _apply_rules(frame: DataFrame, col: str, step_rules: DataFrame, count_cols: dict[str, str],
                 trace: str | None = None) -> DataFrame:
    """Of the rules for a row's value, the first whose gate lets it apply does."""
    def passes(rule: Column) -> Column:
        n: Column = F.lit(None).cast("bigint")
        for gate, name in count_cols.items():
            n = F.when(rule["gate_column"] == F.lit(gate), F.col(name)).otherwise(n)
        return rule["gate_column"].isNull() | (
            F.coalesce(n >= rule["gate_min"], rule["gate_min"].isNull())
            & F.coalesce(n < rule["gate_max"], rule["gate_max"].isNull())
            & n.isNotNull())

    joined = frame.join(step_rules.select(F.col("from_value").alias("_from"), "_rules"), F.col(col) == F.col("_from"), "left")
    joined = joined.withColumn("_hit", F.get(F.filter("_rules", passes), F.lit(0)))
    if trace:
        seen = F.filter("_rules", lambda r: (r["rule_id"] == F.col("_hit.rule_id")) | ~passes(r))
        listed = F.transform(seen, lambda r: F.struct(r["rule_id"].alias("rule_id"), passes(r).alias("applied")))
        joined = joined.withColumn(trace, F.when(F.col("_from").isNotNull(), F.concat(F.col(trace), listed)).otherwise(F.col(trace)))
    edited = F.when(F.col("_hit").isNotNull(), F.col("_hit.to_value")).otherwise(F.col(col))
    return joined.withColumn(col, edited).drop("_from", "_rules", "_hit")


class _Plan:
    """The steps of a rule table: which columns each edits and which it is gated on."""

    def __init__(self, rules: DataFrame):
        if "rule_id" not in rules.columns:
            rules = rules.withColumn("rule_id", F.lit(0))
        # One small job reads the step structure.
        meta = rules.select("step_no", "column_name", "gate_column").distinct().collect()
        self.rules = _rules_by_value(rules)
        self.steps = sorted({m.step_no for m in meta})
        self.edits = {s: sorted({m.column_name for m in meta if m.step_no == s}) for s in self.steps}
        self.gates = {s: sorted({m.gate_column for m in meta if m.step_no == s and m.gate_column}) for s in self.steps}
        self.columns = {m.column_name for m in meta} | {g for gs in self.gates.values() for g in gs}
        self.gate_columns = sorted({g for gs in self.gates.values() for g in gs})
        self.tracked = [g for g in self.gate_columns if all((m.gate_column in (None, g)) for m in meta if m.column_name == g)]

    def of_step(self, step: int, column: str) -> DataFrame:
        return self.rules.where((F.col("step_no") == step) & (F.col("column_name") == column))

    def counted(self, g: str, values: DataFrame) -> DataFrame:
        """For each original value (_orig) of the gate column ``g``, the count of its value
        before each step; ``values`` has the column and its row counts n."""
        lineage = values.select(F.col(g).alias("_orig"), F.col("n").alias("_n0"), F.col(g).alias("_cur"))
        kept = ["_orig"]
        for s in self.steps:
            if g in self.gates[s]:
                name = _count_column(s, g)
                lineage = lineage.withColumn(name, F.sum("_n0").over(Window.partitionBy("_cur")))
                kept.append(name)
            if g in self.edits[s]:
                counts = {g: _count_column(s, g)} if g in self.gates[s] else {}
                lineage = _apply_rules(lineage, "_cur", self.of_step(s, g), counts)
        return lineage.select(*kept)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column``, null included, with their row counts n."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def gates_changed(rules: DataFrame, column: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """The values of the gate column whose rows the rules may edit in another way, now that
    the value counts have changed from ``before`` to ``after``."""
    plan = _Plan(rules)
    bounds = sorted({b for r in rules.where(F.col("gate_column") == column).select("gate_min", "gate_max").distinct().collect() for b in r if b is not None})
    if column not in plan.gate_columns:
        return after.select(column).limit(0)

    def passed(values: DataFrame, name: str) -> DataFrame:
        counted = plan.counted(column, values)
        flags = F.array(*[F.col(c) >= b for c in counted.columns[1:] for b in bounds])
        return counted.select(F.struct("_orig").alias("_value"), flags.alias(name))

    both = passed(before, "_before").join(passed(after, "_after"), "_value")
    return both.where("_before <> _after").select(F.col("_value._orig").alias(column))


def apply_edit_rules(df: DataFrame, rules: DataFrame, trace: str | None = None,
                     gate_counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply an ordered, possibly frequency-gated rule table to ``df`` (see module doc).

    With ``trace``, that column lists for each row the rule that was applied in each step,
    and those for the same value whose gate held them back. Where ``df`` is a part of a
    table, ``gate_counts`` has the ``value_counts`` of each gate column over the whole."""
    plan = _Plan(rules)
    steps, gates, edits, gate_columns, tracked = plan.steps, plan.gates, plan.edits, plan.gate_columns, plan.tracked
    if unknown := plan.columns - set(df.columns):
        raise ValueError(f"rules refer to unknown columns: {sorted(unknown)}")
    if gate_counts is not None and set(gate_columns) - (set(tracked) & set(gate_counts)):
        raise ValueError("part of a table can be edited only if the gates' counts are known at every step")

    out = df.withColumn(trace, F.array().cast(TRACE_TYPE)) if trace else df
    for g in tracked:
        lineage = plan.counted(g, gate_counts[g] if gate_counts else value_counts(df, g))
        out = out.join(lineage, out[g].eqNullSafe(lineage["_orig"]), "left").drop("_orig")

    stale = {g: True for g in gate_columns if g not in tracked}
    latest: dict[str, str] = {}
    for s in steps:
        for g in gates[s]:
            if g in tracked:
                continue
            name = _count_column(s, g)
            if stale[g]:
                counts = out.groupBy(g).agg(F.count(F.lit(1)).alias(name)).withColumnRenamed(g, "_gv")
                out = out.join(counts, out[g].eqNullSafe(counts["_gv"]), "left").drop("_gv")
                stale[g] = False
                latest[g] = name
            else:
                out = out.withColumn(name, F.col(latest[g]))
        for c in edits[s]:
            counts = {g: _count_column(s, g) for g in gates[s]}
            out = _apply_rules(out, c, plan.of_step(s, c), counts, trace)
            if c in stale:
                stale[c] = True
    return out.drop(*[c for c in out.columns if c.startswith("_n_")])
