"""Finds the documents that match each query best, by a BM25 score in whole numbers.

Every task writes an index of its documents in shards: for each query term a list of
postings, in compressed blocks that tell the best score a document in them can have. A
search reads the lists of an item in order of their bounds. Lists whose bounds together
can't reach the k-th best score so far are not essential: documents that only they hold
are never looked at. For the others, the bound of a block decides whether it is worth
decompressing. Each task keeps the k best of its shards, and these are merged at the end.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.llm.repeats import NO_ID, _steps
from sanitas.session import cut_lineage

#: Documents of a shard at most (their places take two bytes), and postings of a block.
SHARD, BLOCK = 16_384, 128
#: Bytes of item texts that are searched at once; beyond them items go in several rounds.
ITEM_BYTES = 32 << 20
#: Letters of any script and digits stay, A to Z in lower case; the rest parts terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_INDEX = "docs binary, lengths binary, n_docs long, n_terms long, terms array<int>, sizes array<int>, tops array<int>, shortest array<int>, lasts array<int>, blocks array<binary>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return text.translate(_TERMS).split()


def _shard(docs: array, postings: array) -> tuple:
    """An index row of documents (doc_id, number of terms) and postings (term, place, occurrences)."""
    ids, lengths = np.array(docs).reshape(-1, 2).T
    term, place, times = np.array(postings).reshape(-1, 3).T
    order = np.lexsort((place, term))
    term, place, times = term[order], place[order], times[order]
    begins = np.flatnonzero(np.append(True, np.diff(term) != 0)) if len(term) else term
    ends = np.append(begins[1:], len(term))
    out = []
    for i, j in zip(begins.tolist(), ends.tolist()):
        for k in range(i, j, BLOCK):
            part = slice(k, min(j, k + BLOCK))
            block = place[part].astype("<u2").tobytes() + times[part].astype("<u4").tobytes()
            out.append((int(term[i]), part.stop - k, int(times[part].max()), int(lengths[place[part]].min()), int(place[part.stop - 1]), zlib.compress(block, 1)))
    return ids.tobytes(), lengths.tobytes(), len(ids), int(lengths.sum()), *([x[c] for x in out] for c in range(6))


def _indexed(vocabulary):
    """The index rows of a partition."""
    def run(batches):
        numbers = vocabulary.value
        docs, postings = array("q"), array("q")
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, texts in _steps(batch):
                for doc_id, text in zip(ids[row:], texts):
                    counts = Counter(terms := terms_of(text))
                    if not terms:
                        continue
                    place = len(docs) // 2
                    for t in counts.keys() & numbers.keys():
                        postings.extend((numbers[t], place, counts[t]))
                    docs.extend((NO_ID if doc_id is None else doc_id, len(terms)))
                    if place + 1 == SHARD:
                        yield record(_shard(docs, postings))
                        docs, postings = array("q"), array("q")
        if docs:
            yield record(_shard(docs, postings))

    def record(row):
        kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 5, pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], [c.split()[0] for c in _INDEX.split(", ")])
    return run


def _impact(times: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a document's score. It grows with the occurrences and
    falls with the document's length, so that extremes of a block give its bound."""
    return 1_000_000_000 * times // (1000 * times + 8 * share)


class Shard:
    """One index row, with the lists that searches have decompressed so far."""

    def __init__(self, row: dict, n: int, total: int):
        self.ids = np.frombuffer(row["docs"], np.int64)
        self.shares = 25 + 75 * np.frombuffer(row["lengths"], np.int64) * n // total
        terms = np.array(row["terms"], np.int64)
        self.bounds = _impact(np.array(row["tops"], np.int64), 25 + 75 * np.array(row["shortest"], np.int64) * n // total)
        self.lasts, self.blocks = np.array(row["lasts"], np.int64), row["blocks"]
        begins = np.flatnonzero(np.append(True, np.diff(terms) != 0)) if len(terms) else terms
        best = np.maximum.reduceat(self.bounds, begins).tolist() if len(terms) else []
        #: Of each term: its first block, the one after its last, and the bound of its list.
        self.lists = dict(zip(terms[begins].tolist(), zip(begins.tolist(), [*begins[1:].tolist(), len(terms)], best)))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of a block's documents and what the term adds to each."""
        if b not in self.open:
            data = zlib.decompress(self.blocks[b])
            n = len(data) // 6
            places = np.frombuffer(data, "<u2", n).astype(np.int64)
            self.open[b] = places, _impact(np.frombuffer(data, "<u4", n, 2 * n).astype(np.int64), self.shares[places])
        return self.open[b]

    def best(self, weights: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and doc_ids of all documents that may be among the k best, given that the
        k-th best so far scores ``least``."""
        lists = sorted((weight * self.lists[t][2], weight, *self.lists[t][:2]) for t, weight in weights.items() if weight and t in self.lists)
        before = np.cumsum([0, *[x[0] for x in lists]]).tolist()  # what the lists below can add together
        scores, essential = np.zeros(len(self.ids), np.int64), len(lists)
        while essential and before[essential] >= max(least, 1):
            essential -= 1
            _, weight, first, end = lists[essential]
            for b in range(first, end):
                places, adds = self.block(b)
                scores[places] += weight * adds
            if len(scores) > k:  # k documents have these scores at least
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        found = np.flatnonzero(scores)
        for i in reversed(range(essential)):
            found = found[scores[found] + before[i + 1] >= least]
            _, weight, first, end = lists[i]
            at = first + np.searchsorted(self.lasts[first:end], found)
            there = np.flatnonzero(at < end)
            worth = there[scores[found[there]] + weight * self.bounds[at[there]] + before[i] >= least]
            for b in np.unique(at[worth]).tolist():
                places, adds = self.block(b)
                mine = found[worth[at[worth] == b]]
                spot = np.minimum(np.searchsorted(places, mine), len(places) - 1)
                scores[mine] += np.where(places[spot] == mine, weight * adds[spot], 0)
        found = found[scores[found] >= max(least, 1)]
        return scores[found], self.ids[found]


def _searched(queries, n: int, total: int, k: int):
    """The k best documents of a partition's shards for each query."""
    def run(batches):
        best = {q: (np.empty(0, np.int64),) * 2 for q in range(len(queries.value))}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], n, total)
                for q, weights in enumerate(queries.value):
                    scores, ids = best[q]
                    found, new = shard.best(weights, k, int(scores[-1]) if len(scores) == k else 0)
                    if len(found):
                        scores, ids = np.append(scores, found), np.append(ids, new)
                        top = np.lexsort((ids, -scores))[:k]
                        best[q] = scores[top], ids[top]
        if not best:
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best.values()])),
             *(pa.array(np.concatenate([x[c] for x in best.values()])) for c in (1, 0))], ["query", "doc_id", "score"])
    return run


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    texts: dict = {}
    for item_id, text in sorted({(r["item_id"], r["text"] or "") for r in items}, key=str):
        texts.setdefault(item_id, Counter()).update(terms_of(text.encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
    index = docs.select("doc_id", "text").mapInArrow(_indexed(spark.sparkContext.broadcast(vocabulary)), _INDEX)
    index = cut_lineage(index, "search-index")

    n, total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n"))
    held = {r["terms"]: r["n"] for r in held.collect()}  # a row for each term of the items at most
    weight = {t: int(np.floor(1000 * np.log((2 * n + 2) / (2 * df + 1)))) for t, df in held.items()}
    queries = [{t: times * weight[t] for word, times in counts.items() if (t := vocabulary[word]) in weight} for counts in texts.values()]

    found = index.mapInArrow(_searched(spark.sparkContext.broadcast(queries), n or 0, total or 1, k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([*enumerate(texts)], "query long, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of highest score for each item: item_id, rank (from 1), doc_id and
    score. Equal scores go by ascending doc_id, null first; documents without any term of
    the item are left out.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Terms
    are runs of letters and digits, with A to Z in lower case. A null text has none. Rows of
    ``docs`` that repeat are ranked one by one. Items that agree on item_id are one, with the
    terms of each of their different texts."""
    items = items.select("item_id", "text")
    rounds = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // ITEM_BYTES)
    return reduce(DataFrame.unionByName, [
        _search(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == r).collect(), k) for r in range(rounds)])
