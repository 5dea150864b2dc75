"""Each stage of the corpus pipeline on odd rows and on an empty table."""

import pytest

import corpus_pipeline
from tests.conftest import data_dir

FILTERS = [name for name, _ in corpus_pipeline.STAGES[:-1]]
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark):
    return spark.read.parquet(f"{data_dir('odd')}/documents.parquet")


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_whole_rows_of_their_input(spark, name):
    docs = documents(spark)
    kept = STAGES[name](spark, docs, data_dir("odd"))
    assert kept.columns == docs.columns
    assert kept.distinct().exceptAll(docs.distinct()).isEmpty()
    assert kept.count() > docs.count() / 3


@pytest.mark.parametrize("name", STAGES)
def test_an_empty_table_stays_empty(spark, name):
    assert STAGES[name](spark, documents(spark).limit(0), data_dir("odd")).isEmpty()


def test_language_stage_drops_texts_without_a_language(spark):
    docs = documents(spark).where("doc_id > 0")
    # Made up for the test: digits and signs only.
    junk = spark.createDataFrame([(-1, "12345 !!! 67890"), (-2, ""), (-3, None)], "doc_id long, text string")
    kept = STAGES["language ID"](spark, docs.unionByName(junk, allowMissingColumns=True), data_dir("odd"))
    assert kept.where("doc_id < 0").isEmpty()
    long = "size(split(text, ' ')) >= 50"
    assert kept.where(long).count() >= 0.95 * docs.where(long).count() > 0


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: copies, texts without words, one very long text and a null id.
    river, forest = "the river runs past the old mill and the town", "a forest path leads to seven quiet lakes"
    rows = [(4, river), (2, river), (2, river), (9, river.upper()), (3, forest), (5, None), (6, " \n"), (7, "word " * 200_000), (None, "only one without an id here")]
    kept = STAGES["near-duplicates"](spark, spark.createDataFrame(rows, "doc_id long, text string"), data_dir("odd"))
    assert sorted(kept.select("doc_id").collect(), key=str) == sorted([(2,), (3,), (5,), (7,), (None,)], key=str)


def test_mixing_stage_keeps_to_its_languages_shares(spark):
    docs = spark.createDataFrame(
        [(i, f"word{i} " * 20, lang, f"src{i % 3}") for lang, ids in [("en", range(600)), ("de", range(600, 1200))] for i in ids],
        "doc_id long, text string, lang string, source string")
    counts = {r["lang"]: r["count"] for r in STAGES["mixing"](spark, docs, data_dir("odd")).groupBy("lang").count().collect()}
    assert abs(counts["en"] - 0.75 * 1080) <= 3 and abs(counts["de"] - 0.25 * 1080) <= 3  # shares of 6 to 2 in 0.9 of all
