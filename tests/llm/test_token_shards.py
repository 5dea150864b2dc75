"""Shards read back slot by slot."""

import base64
import random
from pathlib import Path

import numpy as np
import pytest

from sanitas.llm.token_shards import Layout, feistel, write_token_shards

#: Single bytes and two longer pieces.
RANKS = b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate([bytes([b]) for b in range(256)] + [b"th", b"the"]))


@pytest.mark.parametrize("total", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(total):
    slots = feistel(np.arange(total), total, 3)
    assert sorted(slots.tolist()) == list(range(total))
    assert total < 100 or (slots.tolist() != list(range(total)) and slots.tolist() != feistel(np.arange(total), total, 4).tolist())


def test_round_trip(spark, tmp_path):
    rng = random.Random(2)
    docs = [(i, "".join(rng.choice("the é\n€") for _ in range(rng.randrange(90)))) for i in range(200)] + [(7, None), (None, "x" * 3000), (8, ""), (8, "")]
    spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, slot int").repartition(3).write.parquet(f"{tmp_path}/in")
    table, layout = spark.read.parquet(f"{tmp_path}/in"), Layout(length=50, per_shard=16)
    rows = write_token_shards(table, RANKS, f"{tmp_path}/out", layout).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    pieces, ids, found = {i: bytes([i]) for i in range(256)} | {256: b"th", 257: b"the", 258: b"\0end"}, [], []
    for r in rows:
        (shard,) = Path(r.path).glob("part-*")
        record = shard.read_bytes()[r.offset:r.offset + layout.stride]
        tokens = np.frombuffer(record[:-1], "<u2")
        assert record[-1:] == b"\n" and len(tokens) == 50 and set(tokens[r.n_tokens:].tolist()) <= {258}
        text = b"".join(pieces[t] for t in tokens[:r.n_tokens].tolist())
        found.append(text)
        ids += r.doc_ids
    whole = sum(t.count(b"\0end") for t in found)
    assert whole == len(docs) and sum(map(len, found)) == sum(len((t or "").encode()) for _, t in docs) + 4 * len(docs)
    assert set(ids) == {i for i, _ in docs}
    empty = write_token_shards(table.limit(0), RANKS, f"{tmp_path}/none", layout)
    assert empty.collect() == []
