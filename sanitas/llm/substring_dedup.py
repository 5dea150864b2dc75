"""Removes text that occurs more than once, at the granularity of bytes.

The method is prefix-free parsing. A rolling hash of a few bytes triggers phrase ends, so
that equal text is cut into equal phrases wherever it stands. The distinct phrases with
what follows them (the dictionary) are far fewer than their occurrences (the parse) in
repetitive text. Of the order of all suffixes, removal needs only the groups that agree
on ``width`` bytes, so suffixes are grouped and not sorted; see ``repeats``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sanitas.llm.repeats import Units, Windows, _steps, covered, with_repeats

#: Bytes under the rolling hash.
ROLL = 8


def _bytes(texts: list[bytes]) -> Units:
    data = b"".join(texts)
    first = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
    at = np.arange(len(data), dtype=np.int64)
    rolling = np.zeros(len(data), np.uint64)
    if len(data) >= ROLL:
        # The eight bytes from each position on, read as one number and mixed.
        padded = np.frombuffer(data + b"\0" * ROLL, np.uint8)
        for k in range(ROLL):
            rolling |= padded[k:len(data) + k].astype(np.uint64) << np.uint64(8 * k)
        rolling *= np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(32)
        rolling *= np.uint64(0xD6E8FEB86659FD93)
    return Units(data, at, at + 1, first, (rolling >> np.uint64(32)).astype(np.uint32))


def remove_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``width`` bytes which also starts
    anywhere else, in the same text or another; overlapping occurrences count. Strings
    never cross texts and are judged on the input.

    ``docs`` has doc_id and text; other columns are ignored. One row per input row:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes, which may cut a character in two). A null text is empty. Rows that
    repeat are documents of their own, so each is a copy of the other.
    """
    w = Windows(_bytes, width, min(ROLL, (width - 1) // 2), max(1, min(width // 2, width - 2 * ROLL)), block=width // 16)

    def keep(batches):
        for batch in batches:
            ids, spans, out = batch.column("doc_id"), batch.column("repeats"), []
            for row, texts in _steps(batch):
                for t, text in enumerate(texts):
                    repeats = spans[row + t].as_py()
                    if not repeats:
                        out.append((len(text), 0, 0, text))
                        continue
                    gone = covered(repeats, width, len(text))
                    out.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                                np.frombuffer(text, np.uint8)[~gone].tobytes()))
            n, removed, runs, kept = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return with_repeats(docs, w, later_only=False).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
