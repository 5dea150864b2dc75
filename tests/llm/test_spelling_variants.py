"""Near words against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from sanitas.llm import spelling_variants as variants
from sanitas.llm.spelling_variants import count_words, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one edit makes a of b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(words: dict, ratio: int) -> set:
    forms, out = {}, {}
    for w, n in words.items():
        close = [v for v in words if near(w, v)]
        best = min(close, key=lambda v: (-words[v], v.encode()), default=None)
        forms[w] = best if best and words[best] >= ratio * n else None
        out[w] = len(close)
    root = lambda w: w if forms[w] is None else root(forms[w])
    return {(w, forms[w], root(w), n, out[w], words.get(forms[w])) for w, n in words.items()}


@pytest.mark.parametrize("filter_bytes", [64 << 20, 64])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(variants, "FILTER_BYTES", filter_bytes)  # with the smaller one, nearly every edit is a false positive
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))): int(rng.paretovariate(0.3)) % 10_000 + 1 for _ in range(500)}
    words |= {"aaaaaaaa": 5, "aaaaaaaaa": 25, "日本語": 2, "日本": 10, "日本人": 10, "x" * 3000: 9, "x" * 3001: 1, "alone here": 7}
    rows = [*words.items(), (None, 5), ("", 9), ("zero", 0)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(4)).collect()
    assert len(got) == len(words) and set(map(tuple, got)) == grouped(words, 5)


def test_words_are_counted(spark):
    texts = ["Straße STRASSE strasse, été", None, "", "strasse1strasse ÉTÉÉTÉ ÉTÉÉTÉ", "abc " * 100_000 + "strasse" * 3, "strasse"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) > 5)
    assert {tuple(r) for r in count_words(docs, min_count=2).collect()} == {(w, n) for w, n in expected.items() if n > 1}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
