"""Encoding against the tokenizers library, and round trips."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from sanitas.llm.byte_pairs import BytePairs, decode_ids, encode_texts

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(FILE))


def made_up_texts(n: int) -> list[str]:
    """Invented texts of syllables, runs of one letter, rare scripts and marks."""
    rng = random.Random(n)
    kinds = [["er", "in", "th", "he", "s", "t", "z", "e", "an"], list("ab "), list("=-*  \n\t'st"),
             ["the ", "ing", "<|endoftext|>", " ñer", "stress", "'re ", "12345", "été ", "日本語", "\U00010940", "\u0000", "ᄑ "]]
    texts = ["".join(rng.choice(rng.choice(kinds[:3]) if k % 5 == 4 else kinds[k % 4]) for _ in range(rng.randrange(40))) for k in range(n)]
    return texts + ["".join(chr(rng.randrange(32, 0xD000)) for _ in range(30)) for _ in range(n // 4)]


def test_ids_are_those_of_the_library(library):
    pairs = BytePairs(FILE.read_bytes())
    texts = made_up_texts(4000) + ["z" * 5000, "ab" * 3000, "=" * 999 + " " * 999]
    for text, ids in zip(texts, pairs.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert pairs.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_tables_are_encoded_and_decoded(spark, library):
    rows = list(enumerate(made_up_texts(50))) + [(None, "no id"), (7, None), (7, ""), (8, "twice"), (8, "twice"), (9, "long text " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int")
    got = decode_ids(encode_texts(docs, FILE.read_bytes()), FILE.read_bytes()).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.decoded) for r in got), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    for r in got:
        assert r.n_tokens == len(r.ids) // 4 == len(library.encode(r.decoded, add_special_tokens=False).ids)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, FILE.read_bytes()), FILE.read_bytes()).collect() == []
