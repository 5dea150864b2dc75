"""Groups words with their misspellings: those one letter away that are much more common.

A word has hundreds of neighbours that can be made by an edit, of which hardly any exist.
So the vocabulary is put into Bloom filters, one for each length of words, which are small
enough for every task to have. Tasks generate the edits of their words and look them up;
only those that the filters know are shuffled and joined to the vocabulary itself, which
removes the filters' false positives. A neighbour with a letter more has this word among its
own edits, so insertions needn't be made, and of two letters only one is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.repeats import _steps
from sanitas.session import cut_lineage

#: Letters of a word; A to Z count in lower case.
LETTERS = "a-zÀ-ÿ"
#: Bits that a word has in its filter, and what all filters may take together. With more
#: words than fit, each has fewer bits and more false positives reach the join.
WORD_BITS, FILTER_BYTES = 24, 64 << 20
#: Blocks of 64 bits that are built and collected as one piece.
PIECE = 4096
#: Distinct words that a task counts before it passes them on, and edits it makes at once.
COUNTED, EDITS = 300_000, 1 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """The words of ``docs`` (text; others are ignored) that have so many letters and occur
    so often, with the count n. A null text has none."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for _, texts in _steps(batch):
                for text in texts:
                    counts.update(word.findall(text.translate(_LOWER).decode("utf-8", "replace")))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
                    counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: list[str]):
    """The words of each length: their places and a row of code points for each."""
    lengths = np.array([len(w) for w in words], np.int64)
    for n in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == n)
        yield n, at, np.frombuffer("".join([words[i] for i in at.tolist()]).encode("utf-32-le"), "<u4").reshape(-1, n).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), _BASE)]))


def _places(names: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block that each word has in a filter, and its bits there. A word is named by a
    polynomial of its code points, so that the names of edits follow from its own."""
    x = (names ^ (names >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    bits = np.zeros(len(x), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((x >> np.uint64(6 * k)) & np.uint64(63))
    return (x >> np.uint64(24)) % np.uint64(blocks), bits


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of ``words``."""
    counts = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    bits = min(WORD_BITS, 8 * FILTER_BYTES / max(1, sum(counts.values())))
    blocks = {length: ceil(n * bits / 64) for length, n in counts.items()}

    def placed(batches):
        for batch in batches:
            for length, _, codes in _by_length(batch.column("word").to_pylist()):
                block, mask = _places((codes * _powers(length)).sum(axis=1), blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length)), pa.array((block // PIECE).astype(np.int64)),
                                                  pa.array((block % PIECE).astype(np.int64)), pa.array(mask.view(np.int64))], ["length", "piece", "block", "mask"])

    def built(rows: pa.Table) -> pa.Table:
        piece = np.zeros(PIECE, np.uint64)
        np.bitwise_or.at(piece, rows["block"].to_numpy(), rows["mask"].to_numpy().view(np.uint64))
        return rows.select(["length", "piece"]).slice(0, 1).append_column("bits", pa.array([piece.tobytes()]))

    pieces = (words.select("word").mapInArrow(placed, "length long, piece long, block long, mask long")
              .groupBy("length", "piece").applyInArrow(built, "length long, piece long, bits binary"))
    filters = {length: np.zeros(-(-n // PIECE) * PIECE, np.uint64) for length, n in blocks.items()}
    for r in pieces.toLocalIterator():  # FILTER_BYTES, and a piece for each length, at most
        filters[r["length"]][r["piece"] * PIECE:(r["piece"] + 1) * PIECE] = np.frombuffer(r["bits"], np.uint64)
    return {length: f[:blocks[length]] for length, f in filters.items()}


def _known(names: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    block, bits = _places(names, len(bloom))
    return np.flatnonzero(bloom[block] & bits == bits)


def _edits(codes: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]):
    """Edits of words of one length that the filters know: the word, the place of the
    letter, and the letter that replaces it (0: none)."""
    n, length = codes.shape
    terms = codes * _powers(length)
    sums = np.cumsum(terms, axis=1)
    whole = sums[:, -1]
    if length - 1 in filters:
        name = sums - terms + (whole[:, None] - sums) * _BACK
        fresh = np.ones(codes.shape, bool)  # of equal letters in a row, one is deleted
        fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, at = np.nonzero(fresh)
        hit = _known(name[row, at], filters[length - 1])
        yield row[hit], at[hit], np.zeros(len(hit), np.uint64)
    step = max(1, EDITS // max(1, len(alphabet)))
    powers = _powers(length)
    for first in range(0, n * length, step):
        row, at = np.divmod(np.arange(first, min(first + step, n * length)), length)
        place, letter = np.nonzero(alphabet > codes[row, at][:, None])
        row, at, letter = row[place], at[place], alphabet[letter]
        hit = _known(whole[row] + (letter - codes[row, at]) * powers[at], filters[length])
        yield row[hit], at[hit], letter[hit]


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """What each of ``words`` (word, n) is a misspelling of: word, form, root, n, n_near
    and form_n.

    Two words are near if one inserted, deleted or replaced code point makes one the
    other; n_near counts them. ``form`` is the near word of largest n (of equal ones the
    first by code point) if it occurs ``ratio`` times as often at least, else null, and
    ``form_n`` its n. ``root`` is where forms lead in the end, the word itself without a form.
    Rows that agree on word are one with their counts together; null and empty words, and
    those without a positive count, are left out."""
    if ratio < 2:
        raise ValueError("forms lead in a circle unless they are more common")
    spark = words.sparkSession
    words = cut_lineage(words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).where("n > 0"), "spelling")
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), np.uint64)
    shared = spark.sparkContext.broadcast((alphabet, _filters(words)))

    def edited(batches):
        for batch in batches:
            held = batch.column("word").to_pylist()
            for _, at, codes in _by_length(held):
                for row, place, letter in _edits(codes, *shared.value):
                    source = at[row]
                    made = [(w := held[i])[:p] + (chr(c) if c else "") + w[p + 1:] for i, p, c in zip(source.tolist(), place.tolist(), letter.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.string()), *(batch.column(c).take(pa.array(source)) for c in ("word", "n"))], ["edit", "word", "n"])

    edits = words.mapInArrow(edited, "edit string, word string, n long")
    pairs = cut_lineage(edits.join(words.toDF("edit", "edit_n"), "edit"), "spelling")
    near = pairs.select("word", F.col("edit").alias("other"), F.col("edit_n").alias("other_n")).unionByName(
        pairs.select(F.col("edit").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    formed = words.join(best, "word", "left").withColumn("much", -F.col("best.rank") >= ratio * F.col("n"))
    formed = cut_lineage(formed.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("much"), F.col("best.other")).alias("form"),
                                       F.when(F.col("much"), -F.col("best.rank")).alias("form_n")), "spelling")

    # Each form is so much more common that there are few steps, and each round doubles them.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = log(max(2, words.agg(F.max("n")).first()[0] or 0), ratio)
    for _ in range(ceil(log(max(steps, 1), 2))):
        further = roots.toDF("root", "next")
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
