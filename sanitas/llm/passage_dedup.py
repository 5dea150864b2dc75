"""Removes passages that an earlier text already has, at the granularity of words.

Recompression chooses where to look, and hashes of the words find the repeats. Every text
is a sequence of word symbols. A round gives runs of one symbol, and then pairs of
neighbours, a new symbol each. A symbol's name is a hash
of what it stands for, so all tasks give equal text equal names without an exchange.
Inside equal passages the symbols are the same wherever the passage stands, so the anchors
that they place are too. The symbols themselves are not compared: windows of words around
the anchors are, by their hashes (see ``repeats``). Two rounds are made: after more of them the symbols near the ends of a passage, which depend on the
words around it, would reach across a whole window of 20 words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sanitas.llm.repeats import Units, Windows, _steps, covered, with_repeats

#: How far the symbol at a word depends on the words around it, after two rounds.
REACH = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEVER = np.uint32(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def split_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words joined by one space, where each starts and ends, and the first word of
    each text. Words are what ASCII white space (tab to carriage return, space) parts."""
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    keep = ~space
    keep[1:] |= ~space[:-1]
    ends_raw = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    data = np.where(space, np.uint8(32), raw)[keep]
    if len(space) and space[0]:
        data = data[1:] if keep[0] else data
    gap = data == 32
    ends = np.flatnonzero(gap)
    starts = np.append(0, ends[:-1] + 1) if len(ends) else ends
    first = np.searchsorted(ends_raw, np.append(0, np.cumsum([len(t) + 1 for t in texts])), "left")
    return data.tobytes(), starts, ends, first


def _recompressed(texts: list[bytes]) -> Units:
    data, starts, ends, first = split_words(texts)
    n = len(starts)
    if not n:
        return Units(data, starts, ends, first, np.empty(0, np.uint32))
    # A word's name: a polynomial of its bytes, taken from running sums.
    raw = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.append(np.uint64(0), np.cumsum(raw * _powers(_ODD, len(raw))[:-1]))
    name = _mixed((sums[ends] - sums[starts]) * _powers(_ODD_INVERSE, len(raw))[starts])

    same = np.append(name[1:] == name[:-1], False)
    in_run = same | np.append(False, same[:-1])
    at = np.flatnonzero(~np.append(False, same[:-1]))  # where the symbols start
    name, frozen = name[at], in_run[at]  # a run stays a symbol of its own
    for k in (1, 2):
        side = (_mixed(name + np.uint64(k)) & np.uint64(1)).astype(bool)
        pair = np.append(side[:-1] & ~side[1:] & ~frozen[:-1] & ~frozen[1:], False)
        joined = _mixed(name * _ODD + np.append(name[1:], np.uint64(0)))
        left = ~np.append(False, pair[:-1])
        name, frozen, at = np.where(pair, joined, name)[left], frozen[left], at[left]
    priority = np.full(n, _NEVER)
    priority[at] = (_mixed(name) >> np.uint64(32)).astype(np.uint32)
    return Units(data, starts, ends, first, priority)


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word that lies in a passage of ``width`` words which also starts
    earlier: in a document of smaller doc_id, or before it in the same one. Passages never
    cross documents and are judged on the input.

    ``docs`` has doc_id and text; other columns are ignored. One row per input row:
    doc_id, n_words, n_removed, kept_sha256 and kept (the remaining words, joined by one
    space). A null text has no words. A null doc_id comes before all others; of rows that
    agree on doc_id, none is earlier.
    """
    if width <= 2 * REACH:
        raise ValueError(f"a passage has more than {2 * REACH} words")
    w = Windows(_recompressed, width, REACH, width - 2 * REACH)

    def keep(batches):
        for batch in batches:
            ids, spans, out = batch.column("doc_id"), batch.column("repeats"), []
            for row, texts in _steps(batch):
                for t, text in enumerate(texts):
                    words, repeats = text.split(), spans[row + t].as_py()
                    gone = covered(repeats, width, len(words)) if repeats else None
                    kept = words if gone is None else [x for x, g in zip(words, gone.tolist()) if not g]
                    out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*out) if out else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return with_repeats(docs, w, later_only=True).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
