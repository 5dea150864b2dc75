"""Removes runs of lines that an earlier document already has.

Every line that isn't blank is a symbol of its document's sequence. Prefix doubling names
the runs of 1, 2, 4, ... lines that start at each line, equal runs alike: a run of 2k
lines is named by the two runs of k lines in it. The starts with one name are an interval
of the suffix array whose members share that many lines. Starts whose run occurs once
leave after each round, so later rounds are small. In the intervals for ``min_lines`` all
members but the earliest are later copies; overlapping ones add up to the longest runs.
Shorter runs count too if they have enough words: a long paragraph is often a single line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.llm.joins import join_checked, recurring
from sanitas.session import cut_lineage


def _recurring(runs: DataFrame) -> DataFrame:
    """The runs whose name (a, b) occurs more than once."""
    return cut_lineage(runs.join(recurring(runs, ["a", "b"]), ["a", "b"]), "lines")


def _later_copies(runs: DataFrame, size: int) -> DataFrame:
    """The lines of all ``runs`` of ``size`` lines but the earliest of each name."""
    first = runs.groupBy("a", "b").agg(F.min(F.struct("id", "no")).alias("first"))
    copies = runs.join(first, ["a", "b"]).where(F.struct("id", "no") > F.col("first"))
    return copies.select("id", "version", F.explode(F.sequence(F.col("no"), F.col("no") + size - 1)).alias("no"))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int | None = None) -> DataFrame:
    """Remove the lines of every run of ``min_lines`` or more lines that also starts
    earlier: in a document of smaller doc_id, or before it in the same one. With
    ``min_words``, runs of fewer lines that have so many words go as well. Blank lines
    don't count and stay.

    ``docs`` has doc_id and text; other columns are ignored. One row per input row:
    doc_id, n_lines, n_removed, n_runs (removed runs, as long as they go) and kept (the
    text that is left; null stays null). A null doc_id comes before all others; of rows
    that agree on doc_id, none is earlier."""
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("version"))
    lines = docs.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "line")).where(F.trim("line") != "")
    order = Window.partitionBy("id", "version").orderBy("at")
    # Repeated rows are one document here. "next" counts only the lines that aren't blank.
    named = lines.select("id", "version", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.reverse("line")).alias("b"),
                         F.regexp_count("line", F.lit(r"\S+")).alias("words")).distinct()
    # "upto" counts the words of the document up to the end of the run.
    runs = _recurring(named.withColumn("no", F.row_number().over(order)).withColumn("upto", F.sum("words").over(order)))
    size, wordy = 1, []
    while size < min_lines:
        step = min(size, min_lines - size)
        if min_words is not None:
            wordy.append(_later_copies(runs.where(F.col("words") >= min_words), size))
            step = 1  # a run of any number of lines may have enough words
        later = runs.select("id", "version", (F.col("no") - step).alias("no"), F.col("a").alias("c"), F.col("b").alias("d"), F.col("upto").alias("end"))
        runs = _recurring(runs.join(later, ["id", "version", "no"]).select(
            "id", "version", "at", "no", F.xxhash64("a", "b", "c", "d").alias("a"), F.xxhash64("d", "c", "b", "a").alias("b"),
            (F.col("words") + F.col("end") - F.col("upto")).alias("words"), F.col("end").alias("upto")))
        size += step
    gone = reduce(DataFrame.unionByName, wordy, _later_copies(runs, min_lines))
    gone = cut_lineage(gone.groupBy("id", "version").agg(F.sort_array(F.collect_set("no")).alias("gone")), "lines")

    found = join_checked(docs, gone, ["id", "version"], "left", F.size("gone")).withColumn("lines", F.split("text", "\n", -1))
    # Where the lines that aren't blank stand; "gone" counts these.
    found = found.withColumn("full", F.expr("filter(sequence(1, size(lines)), i -> trim(lines[i - 1]) <> '')"))
    found = found.withColumn("left", F.expr("array_except(sequence(1, size(lines)), transform(gone, i -> full[i - 1]))"))
    return found.select(
        "doc_id", F.coalesce(F.when(F.col("text").isNotNull(), F.size("lines")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.expr("size(array_except(gone, transform(gone, i -> i + 1)))")).cast("long").alias("n_runs"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.expr("array_join(transform(left, i -> lines[i - 1]), '\n')")).alias("kept"))
