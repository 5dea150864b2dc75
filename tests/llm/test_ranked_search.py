"""The best documents against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from sanitas.llm import ranked_search
from sanitas.llm.ranked_search import best_documents


def ranked(docs, items, k):
    """Every document's score for every item, by the definition."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]
    held = [(i, c) for i, t in docs if (c := Counter(terms(t)))]
    n, total, df = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores += [(-score, -1 if i is None else i, i)] if score else []
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("shard, block", [(16_384, 128), (70, 3)])
def test_best_are_those_of_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    rng = random.Random(shard)
    word = lambda: rng.choice(["The", "a", "of", "É", "été", "x9"] + ["w%d" % int(rng.paretovariate(0.4) % 900)] * 3)
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(700)]
    docs += [(i + 700, docs[i % 5][1]) for i in range(60)] + [(900, None), (901, ""), (902, " .,!"), (903, text(20_000)), (None, text(9)), docs[8]]
    items = [(i, text(rng.randrange(1, 40))) for i in range(30)] + [(40, None), (41, "nowhere to be found 123"), (42, docs[3][1]), (None, "the w1")]
    got = best_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3),
                         spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, ranked(docs, items, 10)))


def test_items_in_several_rounds(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "one two " * i) for i in range(9)], "doc_id long, text string")
    items = spark.createDataFrame([(i, "two three") for i in range(20)], "item_id long, text string")
    whole = best_documents(docs, items, 3).collect()
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 50)
    assert len(whole) == 60 and sorted(whole) == sorted(best_documents(docs, items, 3).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).collect() == [] == best_documents(docs, items.limit(0)).collect()
