"""SimHash groups against fingerprints and links computed one by one."""

import random
import re

import pytest
import xxhash

from sanitas.operators.components import components
from sanitas.llm.simhash import links, near_duplicates


def fingerprint(text) -> int:
    words = [w for w in re.split(rb"[\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def grouped(nodes, linked):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_documents_are_grouped_by_fingerprint(spark):
    rng = random.Random(3)
    words = ["Tea", "é", "ÉTÉ", "row", "the", "of", "x", "stone\x0bage", "a b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += [t + " end" for t in texts[:20]] + texts[:6] + [None, "", " \t", "one", "ONE", "two words"]
    rows = list(enumerate(texts)) + [(None, "one"), (None, "quite alone here"), (4, "same id")]
    fps = [fingerprint(t) for _, t in rows]
    root = grouped(sorted(set(fps)), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for (i, _), fp in zip(rows, fps):
        ids = [j for (j, _), other in zip(rows, fps) if root[other] == root[fp] and j is not None]
        least[fp] = min(ids, default=None)
    expected = [(i, f"{fp:016x}", least[fp]) for (i, _), fp in zip(rows, fps)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_join_all_within_the_distance(spark, distance):
    rng = random.Random(distance)
    fps = {rng.getrandbits(63)}
    while len(fps) < 250:
        fps.add(rng.choice(sorted(fps)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) * rng.randrange(2))
    table = spark.createDataFrame([(f,) for f in fps], "fp long")
    got = {r.node: r.root for r in components(links(table, distance)).collect()}
    expected = grouped(sorted(fps), lambda a, b: (a ^ b).bit_count() <= distance)
    assert {f: got.get(f, f) for f in fps} == expected


def test_a_long_chain_is_one_component(spark):
    n = 300
    edges = spark.range(n).selectExpr("(id * 7919) % 1009 u", "((id + 1) * 7919) % 1009 v")
    got = components(edges).collect()
    assert len(got) == n + 1 and {r.root for r in got} == {0}
