"""Finds every window of W units (bytes or words) that occurs more than once in a corpus.

Comparing all windows would move several times the corpus. Instead each window is
assigned an anchor: the position of least priority in its middle part. Priorities depend
only on the text close by, so equal windows have their anchors in the same place, and the
windows of one anchor are neighbours. That gives three rounds, each over what the one
before has left open:

1. *cores*: the text that all windows of an anchor have in common. Where it occurs once,
   none of these windows repeats.
2. *spans*: the text that these windows cover together. Where it occurs again, all of
   them repeat. Equal spans are one class from here on, however many there are.
3. *windows*: spans that differ but share their core lie at the edge of a repeat. The
   windows of one span of each such class are compared one by one.

Spans and windows are compared by 128-bit hashes. Counts are combined before they are
shuffled, and occurrences are joined to the (unique) repeated hashes, so that Spark can
split the rows of a text that occurs very often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.joins import join_checked, recurring
from sanitas.session import cut_lineage

#: Bytes of text that one step of numpy work covers; a longer text is one step of its own.
STEP_BYTES = 1 << 20
#: Stands for a null doc_id; it sorts first, as nulls do.
NO_ID = -(1 << 63)
_LOW32 = np.uint64(0xFFFFFFFF)


@dataclass
class Units:
    """Texts cut into units. Unit i is ``data[starts[i]:ends[i]]``; text t has the units
    ``first[t]`` up to ``first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    priority: np.ndarray


@dataclass(frozen=True)
class Windows:
    """``width`` units a window. The priority of a unit may depend on ``reach`` units on
    either side of it; anchors are looked for in ``zone`` units from the first whose
    surroundings lie in the window. With ``block``, so many neighbouring windows are first
    compared by what they have in common, before each is on its own."""

    cut: Callable[[list[bytes]], Units]
    width: int
    reach: int
    zone: int
    block: int = 0

    def __post_init__(self):
        if self.zone < 1 or self.zone + 2 * self.reach > self.width:
            raise ValueError("the anchor zone and its surroundings must fit in a window")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored(units: Units, w: Windows) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, its unit, and the first and last window start."""
    n, total = len(units.first) - 1, len(units.starts)
    if total < w.width:
        return (np.empty(0, np.int64),) * 4
    ranked = (units.priority.astype(np.uint64) << np.uint64(32)) | np.arange(total, dtype=np.uint64)
    anchor = (sliding_minimum(ranked, w.zone) & _LOW32).astype(np.int64)[w.reach:][:total - w.width + 1]
    text = np.repeat(np.arange(n), np.diff(units.first))[:len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + w.width <= units.first[text + 1])
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    change = np.flatnonzero((np.diff(anchor[starts]) != 0) | (np.diff(text[starts]) != 0)) + 1
    begin, end = np.append(0, change), np.append(change, len(starts)) - 1
    return text[starts[begin]], anchor[starts[begin]], starts[begin], starts[end]


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch as UTF-8, in steps of about STEP_BYTES, with their first row."""
    texts, size, first = [], 0, 0
    for row, text in enumerate(batch.column("text").cast(pa.binary())):
        value = text.as_py() or b""
        texts.append(value)
        size += len(value)
        if size >= STEP_BYTES:
            yield first, texts
            texts, size, first = [], 0, row + 1
    if texts:
        yield first, texts


def _hash128(data: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    digests = b"".join([xxhash.xxh3_128_digest(data[i:j]) for i, j in zip(begin.tolist(), end.tolist())])
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _cores(w: Windows, with_span: bool):
    def run(batches):
        for batch in batches:
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            for row, texts in _steps(batch):
                u = w.cut(texts)
                text, anchor, low, high = anchored(u, w)
                if not len(text):
                    continue
                begin = u.starts[anchor - w.reach].tolist()
                end = u.ends[anchor - w.reach + w.width - w.zone].tolist()
                data = u.data
                core = np.array([xxhash.xxh3_64_intdigest(data[i:j]) for i, j in zip(begin, end)], np.uint64).view(np.int64)
                if not with_span:
                    yield pa.RecordBatch.from_arrays([pa.array(core)], ["core"])
                    continue
                span = _hash128(data, u.starts[low], u.ends[high + w.width - 1])
                base = u.first[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (core, span[:, 0], span[:, 1], ids[row + text], versions[row + text],
                                           *((x - base).astype(np.int32) for x in (low, high, anchor)))],
                    ["core", "a", "b", "id", "version", "low", "high", "at"])
    return run


def _expanded(spans: pa.Array, row: int, n: int, step: int) -> tuple[np.ndarray, ...]:
    """The window starts of all ``open`` ranges of n texts, in blocks of ``step`` that are
    counted from the anchor: text, first and last start, what is left to the block's end
    on the right, anchor and count."""
    held = [(t, x["low"], x["high"], x["at"], x["n"]) for t in range(n) for x in spans[row + t].as_py()]
    t, low, high, at, times = np.array(held, np.int64).T
    near, far = (at - high) // step, (at - low) // step
    blocks = far - near + 1
    t, low, high, at, times = (np.repeat(x, blocks) for x in (t, low, high, at, times))
    k = np.arange(blocks.sum()) + np.repeat(near - np.cumsum(blocks) + blocks, blocks)
    return t, np.maximum(low, at - k * step - step + 1), np.minimum(high, at - k * step), at - k * step, at, times


def _open(w: Windows, step: int):
    """Hashes of the open windows; with a step over 1, of what each block of them shares."""
    def run(batches):
        for batch in batches:
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            for row, texts in _steps(batch):
                u = w.cut(texts)
                text, low, high, top, at, times = _expanded(batch.column("open"), row, len(texts), step)
                unit = top + u.first[text]
                found = _hash128(u.data, u.starts[unit], u.ends[unit + w.width - step])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (found[:, 0], found[:, 1], ids[row + text], versions[row + text],
                                           *(x.astype(np.int32) for x in (low, high, at)), times)],
                    ["a", "b", "id", "version", "low", "high", "at", "n"])
    return run


def _opened(docs: DataFrame, heads: DataFrame, w: Windows, step: int) -> DataFrame:
    heads = cut_lineage(heads.groupBy("id", "version").agg(F.collect_list(F.struct("low", "high", "at", "n")).alias("open")), "repeats")
    return cut_lineage(join_checked(docs, heads, ["id", "version"], "inner", 4 * F.size("open")).mapInArrow(
        _open(w, step), "a long, b long, id long, version int, low int, high int, at int, n long"), "repeats")


def with_repeats(docs: DataFrame, w: Windows, later_only: bool) -> DataFrame:
    """``docs`` (doc_id, text) with ``repeats``: the ranges (low, high) of window
    starts that repeat, null where there are none.

    With ``later_only`` the first occurrence by (doc_id, start) doesn't count. Rows that
    agree on doc_id are told apart by their text."""
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("text").alias("version"))
    repeated = recurring(docs.mapInArrow(_cores(w, False), "core long"), ["core"])
    spans = docs.mapInArrow(_cores(w, True), "core long, a long, b long, id long, version int, low int, high int, at int")
    spans = cut_lineage(spans.join(repeated, "core"), "repeats")

    # Equal spans are a class, which its first member stands for.
    place = F.struct("id", "low", "high", "version", "at")
    classes = cut_lineage(spans.groupBy("a", "b").agg(
        F.first("core").alias("core"), F.count(F.lit(1)).alias("n"), F.min(place).alias("head")), "repeats")
    several = classes.where("n > 1").select("a", "b", "head")
    whole = spans.join(several, ["a", "b"])
    if later_only:
        whole = whole.where(place > F.col("head"))

    # Where spans differ but share their core, some of their windows may still be equal.
    heads = classes.join(recurring(classes, ["core"]), "core").select("n", "head.*")
    if w.block:
        blocks = _opened(docs, heads, w, w.block)
        heads = blocks.join(recurring(blocks, ["a", "b"]), ["a", "b"])
    windows = _opened(docs, heads, w, 1)
    if later_only:
        known = windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("seen"), F.min(F.struct("id", "low")).alias("head")).where("seen > 1")
        single = windows.join(cut_lineage(known, "repeats"), ["a", "b"]).where(F.struct("id", "low") > F.col("head"))
    else:
        known = windows.groupBy("a", "b").agg(F.sum("n").alias("seen")).where("seen > 1")
        single = windows.where("n = 1").join(cut_lineage(known, "repeats"), ["a", "b"])
    single = single.select("id", "version", "low", F.col("low").alias("high"))
    found = whole.select("id", "version", "low", "high").union(single)
    # The ranges don't overlap. Where one ends just before the next, they become one.
    found = found.groupBy("id", "version").agg(F.collect_set("low").alias("low"), F.collect_set("high").alias("high"))
    found = cut_lineage(found.select(
        "id", "version", F.expr("sort_array(array_except(low, transform(high, x -> x + 1)))").alias("low"),
        F.expr("sort_array(array_except(high, transform(low, x -> x - 1)))").alias("high")), "repeats")
    return (join_checked(docs, found, ["id", "version"], "left", 2 * F.size("low"))
            .select("doc_id", "text", F.arrays_zip("low", "high").alias("repeats")))


def covered(repeats: list[dict] | None, width: int, n: int) -> np.ndarray:
    """Which of the ``n`` units of a text lie in a repeated window."""
    edges = np.zeros(n + 1, np.int64)
    for span in repeats or ():
        edges[span["low"]] += 1
        edges[span["high"] + width] -= 1
    return np.cumsum(edges)[:n] > 0
