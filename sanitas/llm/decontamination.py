"""Finds passages of benchmark items in documents.

The method is winnowing: of the hashes of a text's word k-grams, the smallest in every
window of ``WINDOW - GRAM + 1`` neighbours is its fingerprint. Two texts that share
``WINDOW`` words share the fingerprint of that stretch. Documents that share one with the
benchmark are looked at again word by word, which extends the hits to whole passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.llm.joins import join_checked
from sanitas.session import cut_lineage

#: Words of a passage that counts, and of a hashed k-gram.
WINDOW, GRAM = 10, 5
#: Letters of any script and digits; the second form is for text before it is lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> Column:
    # lower() alone would also change letters outside A to Z.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _fingerprints(words: str) -> Column:
    """The winnowed hashes of an array of words; none if it has fewer than WINDOW."""
    gram = ", ".join(f"h[i + {k}]" for k in range(GRAM))
    return F.expr(f"""
        CASE WHEN size({words}) < {WINDOW} THEN array() ELSE
          array_distinct(element_at(transform(array(transform({words}, w -> xxhash64(w))), h ->
            element_at(transform(array(transform(sequence(0, size(h) - {GRAM}), i -> xxhash64({gram}))), g ->
              transform(sequence(1, size(g) - {WINDOW - GRAM}), i -> array_min(slice(g, i, {WINDOW - GRAM + 1})))), 1)), 1)) END""")


def _passages(words: str, lengths: Column) -> Column:
    """Each stretch of as many words as one of ``lengths`` says, with its start."""
    return F.flatten(F.transform(lengths, lambda n: F.when(F.size(words) < n, F.array()).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.struct(
            i.alias("at"), n.alias("n"), F.array_join(F.slice(words, i, n), " ").alias("passage"))))))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with id and version, which tell texts with the same doc_id apart."""
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("version"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text; others are ignored) what it shares with the
    ``benchmark`` (item_id, text): doc_id, n_words, n_hit (words inside a shared passage),
    n_items (items with a shared passage), items_sha256 (of their ids, sorted as strings
    and joined by commas) and contaminated (n_hit > 0).

    A passage is WINDOW consecutive words of an item, or a shorter item as a whole. A null
    text has no words. Items that agree on item_id are one; words shared with items whose
    item_id is null are hits, but these items are not counted. Rows that agree on doc_id
    are told apart by their text."""
    docs = _keyed(docs)
    hits = _hits(docs, benchmark)
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return join_checked(docs, hits, ["id", "version"], "left", F.size(ids)).select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no passage with the
    ``benchmark``. Each row is judged by its own text, whatever others have its doc_id."""
    hits = _hits(_keyed(docs), benchmark).select(F.col("id").alias("_id"), F.col("version").alias("_version"))
    keyed = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-(1 << 63))), "_version": F.xxhash64("text")})
    return join_checked(keyed, hits, ["_id", "_version"], "left_anti").select(docs.columns)


def _hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """n_hit and items of the texts (id, version) that share a passage with ``benchmark``."""
    items = cut_lineage(benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0"), "decontamination")
    length = F.least(F.size("words"), F.lit(WINDOW))
    passages = cut_lineage(items.select("item_id", F.explode(_passages("words", F.array(length))).alias("p"))
                           .groupBy("p.passage").agg(F.collect_set("item_id").alias("items")), "decontamination")
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())  # ten values at most

    prints = cut_lineage(items.select(F.explode(_fingerprints("words")).alias("print")).distinct(), "decontamination")
    words = docs.select("id", "version", _words("text").alias("words"))
    suspects = join_checked(words.select("id", "version", F.explode(_fingerprints("words")).alias("print")), prints, ["print"], "left_semi")
    if lengths and lengths[0] < WINDOW:
        # Items too short for a fingerprint of their own are looked up as they are.
        short = [n for n in lengths if n < WINDOW]
        stretches = words.select("id", "version", F.explode(_passages("words", F.array(*map(F.lit, short)))).alias("p"))
        suspects = suspects.select("id", "version").unionByName(
            join_checked(stretches.select("id", "version", "p.passage"), passages.select("passage"), ["passage"], "left_semi")
            .select("id", "version"))
    suspects = cut_lineage(suspects.select("id", "version").distinct(), "decontamination")

    stretches = (join_checked(docs, suspects, ["id", "version"], "left_semi")
                 .select("id", "version", _words("text").alias("words"))
                 .select("id", "version", F.explode(_passages("words", F.array(*map(F.lit, lengths)).cast("array<int>"))).alias("p"))
                 .select("id", "version", "p.*"))
    shared = cut_lineage(join_checked(stretches, passages, ["passage"], "inner", F.size("items")), "decontamination")
    hit = (shared.select("id", "version", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1)).alias("word")).distinct()
           .groupBy("id", "version").agg(F.count(F.lit(1)).alias("n_hit")))
    found = (shared.select("id", "version", F.explode("items").alias("item")).distinct()
             .groupBy("id", "version").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return cut_lineage(hit.join(found, ["id", "version"], "left"), "decontamination")
