"""Removed lines against a version that compares every run of lines."""

import random

import pytest

from sanitas.llm.line_dedup import remove_repeated_lines
from sanitas.llm.queries import repeated_lines


def expected_lines(docs, size, words=None):
    full = [[(k, x) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")] for _, t in docs]
    place = lambda d, i: (-1 if docs[d][0] is None else docs[d][0], i)
    first = {}
    sizes = [size] if words is None else range(1, size + 1)
    runs = [[(i, n, key) for n in sizes for i in range(len(lines) - n + 1) for key in [tuple(x for _, x in lines[i:i + n])]
             if n == size or len(" ".join(key).split()) >= words] for lines in full]
    for d, found in enumerate(runs):
        for i, _, key in found:
            first[key] = min(first.get(key, place(d, i)), place(d, i))
    out = []
    for d, lines in enumerate(full):
        gone = sorted({i + k for i, n, key in runs[d] for k in range(n) if first[key] < place(d, i)})
        at = {lines[i][0] for i in gone}
        text = docs[d][1]
        kept = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in at)
        out.append((docs[d][0], 0 if text is None else text.count("\n") + 1, len(gone), sum(i - 1 not in gone for i in gone), kept))
    return out


@pytest.mark.parametrize("size, words", [(1, None), (2, None), (3, None), (5, None), (2, 3), (5, 7)])
def test_later_runs_go(spark, size, words):
    rng = random.Random(size)
    line = lambda: rng.choice(["", "  ", "All rights reserved", "a", "b", "c"] + ["line %d" % rng.randrange(40)] * 4)
    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 25)))) for i in range(50)]
    docs += [(60 + i, docs[i][1] + "\nnew\n") for i in range(10)] + [(None, docs[3][1]), (80, None), (81, ""), (82, "x\n" * 9), docs[7]]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, gone int")
    got = remove_repeated_lines(table, size, words).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected_lines(docs, size, words), key=str)
    assert remove_repeated_lines(table.limit(0), size, words).collect() == []


def test_long_single_lines_go_and_short_ones_stay(spark, tmp_path):
    long = " ".join("word%d" % i for i in range(20))
    docs = [(1, long), (2, long), (3, "Read more\n" + long + "\nnew"), (4, "Read more"), (5, "Read more\nnew"), (6, "Read more\nnew")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id: r.kept for r in repeated_lines(spark, str(tmp_path)).collect()}
    assert kept == {1: long, 2: "", 3: "Read more\nnew", 4: "Read more", 5: "Read more\nnew", 6: ""}
