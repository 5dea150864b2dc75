"""Repeated strings and passages against versions that compare every window."""

import hashlib
import random
from collections import Counter

import pytest

from sanitas.llm import joins
from sanitas.llm.passage_dedup import remove_repeated_passages, split_words
from sanitas.llm.substring_dedup import remove_repeated_bytes


def made_up_texts(seed: int, width: int) -> list:
    """Invented texts with copies, edited copies, shared and inner repeats, and odd ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "be", "été", "row", "stone", "w%d" % rng.randrange(400)])
    text = lambda n: "".join(word() + rng.choice([" ", " ", "  ", "\n", "\t "]) for _ in range(n))
    shared = [text(width * 2) for _ in range(3)]
    texts = [text(rng.randrange(1, 150)) for _ in range(25)]
    texts += [text(9) + rng.choice(shared) + text(30) for _ in range(12)] + shared
    texts += [t[:k] + "x" + t[k:] for t in texts[5:20] for k in [len(t) // 2]] + texts[:5]
    texts += ["again and " * 60, "the " * 90, "z" * 500, "ab" * 300, None, "", " \n", text(3000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, broadcast", [(1, joins.BROADCAST_VALUES), (2, 0)])
def test_bytes_of_repeated_strings_are_removed(spark, monkeypatch, seed, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", broadcast)
    width = 60
    rows = list(enumerate(made_up_texts(seed, 10))) + [(None, "odd " * 5), (3, "same id " * 20)]
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    expected = []
    for (doc_id, _), d in zip(rows, data):
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((doc_id, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, repeats string")
    got = [tuple(r)[:5] for r in remove_repeated_bytes(docs, width).collect()]
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("seed, broadcast", [(1, joins.BROADCAST_VALUES), (2, 0), (3, 0)])
def test_words_of_later_passages_are_removed(spark, monkeypatch, seed, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", broadcast)
    width = 20
    rows = list(enumerate(made_up_texts(seed, 25))) + [(None, "odd " * 30)]
    words = [(t or "").encode().split() for _, t in rows]
    place = lambda k, i: (-1 if rows[k][0] is None else rows[k][0], i)
    first = {}
    for k, ws in enumerate(words):
        for i in range(len(ws) - width + 1):
            key = tuple(ws[i:i + width])
            first[key] = min(first.get(key, place(k, i)), place(k, i))
    expected = []
    for k, ws in enumerate(words):
        gone = [False] * len(ws)
        for i in range(len(ws) - width + 1):
            if first[tuple(ws[i:i + width])] < place(k, i):
                gone[i:i + width] = [True] * width
        kept = b" ".join(w for w, g in zip(ws, gone) if not g)
        expected.append((rows[k][0], len(ws), sum(gone), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r)[:4] for r in remove_repeated_passages(docs, width).collect()]
    assert Counter(got) == Counter(expected)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).collect() == [] == remove_repeated_passages(docs).collect()


def test_words_are_split_at_ascii_white_space_only():
    texts = [b"  a\xc2\xa0b\x1c c ", b"", b"\n", b"d\te"]
    data, starts, ends, first = split_words(texts)
    assert [data[i:j] for i, j in zip(starts, ends)] == [b"a\xc2\xa0b\x1c", b"c", b"d", b"e"]
    assert first.tolist() == [0, 2, 2, 2, 4]
