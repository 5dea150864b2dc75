"""Shared passages against a version that looks every one of them up in every text."""

import hashlib
import random
import re

from corpus_pipeline import without_benchmark
from sanitas.llm.decontamination import benchmark_hits

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_hits(docs, items):
    out = []
    for doc_id, text in docs:
        ws, hit, ids = words(text), set(), set()
        for item_id, item in items:
            its = words(item)
            n = min(10, len(its))
            wanted = {tuple(its[i:i + n]) for i in range(len(its) - n + 1)} if its else set()
            at = [i for i in range(len(ws) - n + 1) if tuple(ws[i:i + n]) in wanted] if wanted else []
            hit |= {i + k for i in at for k in range(n)}
            ids |= {str(item_id)} if at and item_id is not None else set()
        out.append((doc_id, len(ws), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return out


def case(seed, short):
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "of", "ÉTÉ", "straße", "k%d" % rng.randrange(60), "42"])
    text = lambda n: " ".join(word() + rng.choice(["", ",", "\n", "'s"]) for _ in range(n))
    items = [(i, text(rng.randrange(10, 50))) for i in range(12)] + [(3, text(20)), (None, text(15)), (90, None), (91, "?!")]
    items += [(50 + n, text(n)) for n in (1, 4, 9)] * short
    docs = [(i, text(rng.randrange(0, 90))) for i in range(30)]
    for i in range(30, 60):
        ws = re.split(" ", rng.choice(items[:14])[1])
        a = rng.randrange(max(1, len(ws) - 9))
        docs.append((i, text(7) + " " + " ".join(ws[a:a + rng.randrange(8, 30)]).upper().replace("É", "É") + " - " + text(5)))
    return docs + [docs[40], (5, "same id"), (None, items[0][1]), (70, None), (71, ""), (72, "...")], items


def test_hits_are_those_of_plain_search(spark):
    for seed, short in ((1, False), (2, True)):
        docs, items = case(seed, short)
        got = benchmark_hits(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, words int"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected_hits(docs, items), key=str)


def test_only_rows_with_a_passage_go(spark, tmp_path):
    item = " ".join("k%d" % i for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, "clean"), (None, None), (7, "other text"), (8, "more")]
    docs = spark.createDataFrame([*clean, (None, item), (7, "so " + item), (9, item)], "doc_id long, text string")
    assert sorted(map(tuple, without_benchmark(spark, docs, str(tmp_path)).collect()), key=str) == sorted(clean, key=str)


def test_empty_tables(spark):
    docs, items = case(1, False)
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_hits(table.limit(0), benchmark).collect() == []
    clean = benchmark_hits(table, benchmark.limit(0)).collect()
    assert len(clean) == len(docs) and not any(r.contaminated or r.n_items for r in clean)
