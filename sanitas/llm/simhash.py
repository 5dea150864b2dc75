"""Groups texts whose SimHash fingerprints differ in at most two bits.

The search is multi-index hashing. Both 32-bit segments of a fingerprint are looked up
with every value at most one bit away, next to the unchanged other segment. Two
fingerprints that differ in two bits meet in an entry between them, so an entry never
holds more than 65 of them, however many near copies there are, and one link from each to
the least joins all of them. Tables keyed by one segment alone would pair all near copies
that agree in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.operators.components import components
from sanitas.llm.passage_dedup import split_words
from sanitas.llm.repeats import _steps
from sanitas.session import cut_lineage

#: Seed of the shingle hash.
SEED = 42


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    data, starts, ends, first = split_words([t.lower() for t in texts])  # bytes: A to Z only
    out, words = np.zeros(len(texts), np.uint64), np.diff(first)
    some = np.flatnonzero(words)
    if not len(some):
        return out
    n = np.maximum(words[some] - shingle + 1, 1)
    total = np.cumsum(n)
    at = np.arange(total[-1]) + np.repeat(first[some] - total + n, n)
    last = at + np.repeat(np.minimum(words[some], shingle) - 1, n)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(data[i:j], SEED) for i, j in zip(starts[at].tolist(), ends[last].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    ones = np.add.reduceat(bits, total - n, axis=0, dtype=np.int32)
    out[some] = np.packbits(2 * ones > n[:, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fp, the SimHash of its text as a long: bit i is set if it is set in more
    than half of the hashes of its word shingles, repeats included. Fewer words than a
    shingle are one shingle; a null text or one without words has fingerprint 0."""
    def run(batches):
        for batch in batches:
            fps = [_fingerprints(texts, shingle) for _, texts in _steps(batch)]
            fps = np.concatenate(fps).view(np.int64) if fps else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (u, v) that join all of the distinct fingerprints ``fp`` which differ in at
    most ``max_distance`` bits, 0 to 2, directly or over others."""
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance is 0, 1 or 2")
    if not max_distance:
        return fps.select(F.col("fp").alias("u"), F.col("fp").alias("v")).limit(0)
    near = F.expr("explode(concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i))))")
    entry = Window.partitionBy("entry")
    # With one bit the entry's own fingerprint is the only one that the others may join.
    hub = F.min("fp") if max_distance == 2 else F.min(F.when(F.col("fp") == F.col("entry"), F.col("fp")))
    found = fps.select("fp", near.alias("entry")).withColumn("hub", hub.over(entry)).where("hub <> fp")
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("hub")))
    return found.where(distance <= max_distance).select(F.col("fp").alias("u"), F.col("hub").alias("v")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; others are ignored): doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id among the documents that
    can be reached over links of at most ``max_distance`` bits, its own included. It is
    null where all of these are null."""
    hashed = cut_lineage(fingerprints(docs, shingle), "simhash")
    distinct = cut_lineage(hashed.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")
    roots = components(links(distinct, max_distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(ids, "root").select("fp", "component_id")
    return hashed.join(members, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
