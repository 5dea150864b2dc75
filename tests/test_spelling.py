"""Drafted spelling rules against a comparison of all values."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sanitas import jobs
from sanitas.plans import rule_table
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def drafts(rows, rules):
    out = []
    for column in ("city", "dba_name", "aka_name"):
        counts = Counter(r[column] for r in rows if r[column] is not None)
        text = {v: re.sub("[ \t\n\x0b\x0c\r]+", " ", v.upper().strip(" \t\n\x0b\x0c\r")) for v in counts}
        values = [v for v in counts if len(text[v]) >= 5]
        for v in values:
            near = [(d, -counts[w], w) for w in values if counts[w] >= 10 * counts[v] and abs(len(text[v]) - len(text[w])) < 3
                    and (d := edits(text[v], text[w])) <= 2]
            if near:
                d, n, w = min(near)
                out.append((column, v, w, d, counts[v], -n, (column, v) in rules))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drafts_are_those_of_all_pairs(spark, folder):
    t = jobs.Inputs(spark, data_dir(folder))
    rules = {(r.column_name, r.from_value) for r in t.rules.collect()}
    got = jobs.draft_spelling_rules(spark, data_dir(folder)).collect()
    expected = drafts(t.raw.select("city", "dba_name", "aka_name").collect(), rules)
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == set(expected)


def test_short_texts_and_repeated_letters(spark):
    # Made up for the test: texts just long enough, and texts that repeat few letter pairs.
    names = {"ABCDE": 30, "XBCDY": 2, "AXXDE": 1, "BCD": 1, "AAAAA": 50, "AAAAAAA": 4, "AAAAAAAA": 3, "BAAAAB": 2, "ababa": 1, "BABAB": 20, " ba  b ab ": 1, "BA B AB": 10}
    raw = spark.createDataFrame([(n,) for n, k in names.items() for _ in range(k)], "dba_name string").withColumns({"city": F.lit(None).cast("string"), "aka_name": F.lit("")})
    rules = spark.createDataFrame([(7, 2, "dba_name", "AXXDE", "?")], "rule_id long, step_no int, column_name string, from_value string, to_value string")
    got = rule_table.draft_spelling_rules(raw, rules)
    expected = drafts(raw.collect(), {("dba_name", "AXXDE")})
    assert set(map(tuple, got.collect())) == set(expected)
    new = rule_table.as_rules(got, rules).orderBy("rule_id").collect()
    assert [r.rule_id for r in new] == list(range(8, 8 + len(expected) - 1)) and {r.step_no for r in new} == {3}
