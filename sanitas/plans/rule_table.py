"""Checks of the edit rule table itself, to keep it small, and drafts of new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import normal_address
from sanitas.operators.ordered import rows_before
from sanitas.operators.spelling import similar_texts
from sanitas.session import cut_lineage


def _value_counts(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per column and value, for the given columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("from_value")) for c in columns])
    return (raw.select(F.inline(cells)).where("from_value IS NOT NULL")
            .groupBy("column_name", "from_value").agg(F.count(F.lit(1)).alias("n_rows")))


def _that_occur(rules: DataFrame) -> DataFrame:
    """The rules whose value is in the table or made by an earlier rule that occurs itself."""
    occurring, n = rules.where("n_rows > 0"), -1
    # Each pass follows the chains of rules by one more rule, so it ends with the longest.
    while n != (n := occurring.count()):
        made = occurring.groupBy("column_name", F.col("to_value").alias("from_value")).agg(F.min("step_no").alias("_made"))
        occurring = cut_lineage(rules.join(made, ["column_name", "from_value"], "left")
                                .where("n_rows > 0 OR _made < step_no").select(rules.columns), "rule_table")
    return occurring


def rule_table_checks(rules: DataFrame, raw: DataFrame) -> DataFrame:
    """Rules whose value never occurs, and rules whose result a later step rewrites, with
    that step's rule. Frequency gates are ignored."""
    used = [r.column_name for r in rules.select("column_name").distinct().collect() if r.column_name in raw.columns]
    columns = ["rule_id", "step_no", "column_name", "from_value", "to_value"]
    counted = rules.select(columns).withColumn("n_rows", F.lit(0).cast("bigint"))
    if used:
        counted = rules.select(columns).join(_value_counts(raw, used), ["column_name", "from_value"], "left").select(
            *columns, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    counted = cut_lineage(counted, "rule_table")
    occurring = _that_occur(counted).select("rule_id", F.lit(False).alias("never_occurs"))
    later = rules.groupBy("column_name", F.col("from_value").alias("to_value"), F.col("step_no").alias("_step")).agg(
        F.min("rule_id").alias("_rule"))
    rewritten = (rules.select("rule_id", "step_no", "column_name", "to_value").join(later, ["column_name", "to_value"])
                 .where("_step > step_no").groupBy("rule_id")
                 .agg(F.min(F.struct("_step", "_rule"))["_rule"].alias("rewritten_by")))
    return (counted.join(occurring, "rule_id", "left").join(rewritten, "rule_id", "left")
            .select(*columns, "n_rows", F.coalesce("never_occurs", F.lit(True)).alias("never_occurs"), "rewritten_by")
            .where("never_occurs OR rewritten_by IS NOT NULL"))


#: Columns whose misspellings are looked for, how long a text must be, how many edits it may
#: be away, and how much more common the right spelling is.
SPELLED, SHORTEST, MAX_EDITS, MORE_COMMON = ["city", "dba_name", "aka_name"], 5, 2, 10


def draft_spelling_rules(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Misspelt values and what they probably mean: of the values of the same column that are
    at most MAX_EDITS edits away and MORE_COMMON times as frequent the nearest, then the most
    frequent, then the first by code point. Case and spacing don't count, so that two
    spellings may be no edit apart. ``known`` tells whether a rule has the value already."""
    values = _value_counts(raw, SPELLED).withColumn("text", normal_address(F.col("from_value")))
    values = cut_lineage(values.where(F.char_length("text") >= SHORTEST), "rule_table")
    # Of the values that are spelt alike, only the most frequent can be the right one.
    best = F.min(F.struct((-F.col("n_rows")).alias("rank"), "from_value"))
    texts = cut_lineage(values.groupBy("column_name", "text").agg(F.min("n_rows").alias("fewest"), F.max("n_rows").alias("most"), best.alias("best")), "rule_table")
    pairs = similar_texts(texts.drop("best"), "column_name", MAX_EDITS, MORE_COMMON).unionByName(
        texts.select("column_name", "text", F.col("text").alias("other"), F.lit(0).alias("distance")))
    right = texts.select("column_name", F.col("text").alias("other"), "best")
    meant = values.join(pairs.join(right, ["column_name", "other"]), ["column_name", "text"]).where(-F.col("best.rank") >= MORE_COMMON * F.col("n_rows"))
    chosen = meant.groupBy("column_name", "from_value", "n_rows").agg(F.min(F.struct("distance", "best")).alias("to"))
    known = rules.select("column_name", "from_value", F.lit(True).alias("known")).distinct()
    return chosen.join(known, ["column_name", "from_value"], "left").select(
        "column_name", "from_value", F.col("to.best.from_value").alias("to_value"), "to.distance", F.col("n_rows").alias("n_from"),
        (-F.col("to.best.rank")).alias("n_to"), F.coalesce("known", F.lit(False)).alias("known"))


def as_rules(drafts: DataFrame, rules: DataFrame) -> DataFrame:
    """Drafts that aren't known yet as a new last step of the rule table, without a gate."""
    last = rules.agg(F.coalesce(F.max("rule_id"), F.lit(0)), F.coalesce(F.max("step_no"), F.lit(0))).first()
    new = rows_before(drafts.where("NOT known"), ["column_name", "from_value"], name="_no")
    filled = {"rule_id": F.col("_no") + last[0] + 1, "step_no": F.lit(last[1] + 1), "column_name": F.col("column_name"),
              "from_value": F.col("from_value"), "to_value": F.col("to_value")}
    return new.select([filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rules.schema.fields])
