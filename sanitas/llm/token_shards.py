"""Writes a corpus as token ids in training order.

The tokens of all documents, each followed by an end mark, are cut into sequences of equal
length. A keyed Feistel permutation gives every sequence its slot in the training order
without a sort or a table of numbers; since it permutes a power of two, numbers that fall
outside are permuted again (cycle walking). A shard holds a range of slots. Its records
are equally long, so a reader finds slot s at a known offset and can resume anywhere.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import fresh_dir

#: How the vocabulary expects text to be split before it is encoded.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@dataclass(frozen=True)
class Layout:
    """``length`` token ids of two bytes, low byte first, and a line feed make a record. The
    vocabulary's first free id is the end mark, and fills the last sequence of a file."""

    length: int = 1024
    per_shard: int = 8192
    seed: int = 17

    @property
    def stride(self) -> int:
        return 2 * self.length + 1


def feistel(numbers: np.ndarray, total: int, seed: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 to total - 1, drawn by ``seed``, applied to ``numbers``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in range(rounds):
            mixed = (right + np.uint64((seed * 1_000_003 + k) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= np.uint64(total)]
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={}), max(vocabulary.values()) + 1


def _encoded(batches, ranks: bytes):
    """Each document's doc_id and its token ids, with the end mark."""
    encoding, end = _encoding(ranks)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            tokens = encoding.encode_ordinary(text.as_py() or "")
            tokens.append(end)
            yield doc_id, tokens


def _sequences(batches, ranks: bytes, length: int):
    """The token sequences of a partition: bytes, tokens before the filling, doc_ids."""
    size, waiting, ids = 2 * length, bytearray(), []
    for doc_id, tokens in _encoded(batches, ranks):
        waiting += pack(f"<{len(tokens)}H", *tokens)
        ids.append(doc_id)
        full = len(waiting) // size * size
        if full:
            whole = bytes(waiting[:full])
            del waiting[:full]
            for k in range(0, full, size):
                yield whole[k:k + size], length, ids
                ids = [doc_id]
            ids = ids if waiting else []
    if waiting:
        n = len(waiting) // 2
        yield bytes(waiting) + pack("<H", _encoding(ranks)[1]) * (length - n), n, ids


def write_token_shards(docs: DataFrame, vocabulary: bytes, path: str | None = None, layout: Layout = Layout()) -> DataFrame:
    """Write ``docs`` (doc_id, text; others are ignored) under ``path``, a new folder of the
    shared one by default, and return one row per sequence: slot, path (of the shard),
    offset, n_tokens and doc_ids, the documents that it has tokens of.

    ``vocabulary`` is the content of a file of byte-pair ranks. Texts are encoded once, into
    a table in the shared folder, as slots need the number of all sequences. A null text has
    only its end mark."""
    spark, path = docs.sparkSession, path or fresh_dir(docs.sparkSession, "token-shards")
    ranks = spark.sparkContext.broadcast(vocabulary)
    if _encoding(vocabulary)[1] >= 1 << 16:
        raise ValueError("token ids must fit in two bytes")

    def cut(batches):
        part, out = TaskContext.get().partitionId(), []
        for no, sequence in enumerate(_sequences(batches, ranks.value, layout.length)):
            out.append((part, no, *sequence))
            if len(out) == 1000:
                yield rows(out)
                out = []
        yield rows(out)

    def rows(out):
        types = {"part": pa.int32(), "no": pa.int64(), "tokens": pa.binary(), "n_tokens": pa.int32(), "doc_ids": pa.list_(pa.int64())}
        columns = zip(*out) if out else ((),) * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    listed = fresh_dir(spark, "token-sequences")
    (docs.select("doc_id", "text").mapInArrow(cut, "part int, no long, tokens binary, n_tokens int, doc_ids array<long>")
     .write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "9").parquet(listed))
    sequences = spark.read.parquet(listed)
    sizes = {r["part"]: r["count"] for r in sequences.groupBy("part").count().collect()}  # one for each input partition
    total, before = 0, {}
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    starts = spark.sparkContext.broadcast(before)

    def numbered(batches):
        for b in batches:
            first = np.array([starts.value[p] for p in b.column("part").to_pylist()], np.int64)
            slots = feistel(first + b.column("no").to_numpy(), total, layout.seed)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *b.columns[2:]], ["slot", *b.schema.names[2:]])

    def packed(batches):
        codec = pa.Codec("zstd", compression_level=3)
        for b in numbered(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([codec.compress(t, asbytes=True) for t in b.column(1).to_pylist()], pa.binary())], b.schema.names)

    def unpacked(batches):
        codec = pa.Codec("zstd")
        for b in batches:
            tokens = [codec.decompress(t, 2 * layout.length, asbytes=True) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(tokens, pa.binary()), b.column(2)], b.schema.names)

    shard = F.floor(F.col("slot") / layout.per_shard)
    # Sequences are compressed on their way, as Spark's own compression leaves more of them. The
    # text writer puts down the bytes as they are, and a line feed after each record.
    (sequences.select("part", "no", "tokens").mapInArrow(packed, "slot long, tokens binary").withColumn("shard", shard)
     .repartition("shard").mapInArrow(unpacked, "slot long, tokens binary, shard long").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(path))
    return (sequences.select("part", "no", "n_tokens", "doc_ids").mapInArrow(numbered, "slot long, n_tokens int, doc_ids array<long>")
            .select("slot", F.concat(F.lit(f"{path}/shard="), shard.cast("string")).alias("path"),
                    (F.pmod("slot", F.lit(layout.per_shard)) * layout.stride).alias("offset"), "n_tokens", "doc_ids"))
