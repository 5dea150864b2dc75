"""Accuracy on texts kept from training, and odd texts."""

import random

from pyspark.sql import functions as F

from sanitas.llm.language import held_out, predict, train


def made_up(n):
    """Invented words of three alphabets of syllables."""
    rng = random.Random(1)
    kinds = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ün", "ber"], "cc": ["да", "не", "ко"]}
    word = lambda k: "".join(rng.choice(kinds[k] + ["e", "n"]) for _ in range(rng.randrange(1, 5)))
    return [(i, " ".join(word(k) for _ in range(rng.randrange(3, 80))), k) for i in range(n) for k in [rng.choice("aabbcc"[::2]) * 2]]


def test_languages_of_held_out_texts(spark):
    docs = spark.createDataFrame(made_up(1500), "doc_id long, text string, lang string")
    model = train(docs.where(~held_out()), per_language=300)
    got = predict(docs.where(held_out()).select("doc_id", "text", F.col("lang").alias("score_of")), model).collect()
    assert len(got) > 200
    assert sum(r.lang_pred == r.score_of for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got) and sum(r.rejected for r in got) < 0.03 * len(got)


def test_odd_texts(spark):
    docs = spark.createDataFrame(made_up(300), "doc_id long, text string, lang string")
    model = train(docs.union(spark.createDataFrame([(None, "x", None), (1, None, "aa")], docs.schema)))
    odd = [(1, None), (2, ""), (3, "12 .. !"), (4, "é"), (None, "balo " * 200_000), (1, None)]
    got = predict(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False, True]
    assert all(r.rejected and r.score == 0 for r in got if r.lang_pred == "und")
    none = train(docs.limit(0))
    assert none is None and {r.lang_pred for r in predict(docs, none).collect()} == {"und"}
    assert predict(docs.limit(0), model).collect() == []
