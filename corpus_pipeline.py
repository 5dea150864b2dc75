"""From raw documents to token shards for training.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``, a table with
the columns of documents; the last one writes shards and lists their sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.decontamination import without_hits
from sanitas.llm.joins import join_checked, recurring
from sanitas.llm.language import predict, train
from sanitas.llm.queries import mixed, sharded
from sanitas.llm.repeats import NO_ID
from sanitas.llm.simhash import near_duplicates
from sanitas.session import cut_lineage


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model is sure enough of."""
    return predict(docs, train(docs)).where("NOT rejected").select(docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is among ``ids``; null equals null here."""
    ids = cut_lineage(ids.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id")).distinct(), "pipeline")
    return join_checked(docs.withColumn("_id", F.coalesce("doc_id", F.lit(NO_ID))), ids, ["_id"], "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of each group of near copies. Rows that repeat in
    doc_id and text count once; other texts with the same doc_id stay or go with it."""
    groups = near_duplicates(docs, shingle=3, max_distance=2)
    first = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    kept = _without(docs, groups.groupBy("doc_id").agg(F.max(first).alias("first")).where("NOT first"))
    again = recurring(docs, ["doc_id"])
    if again.isEmpty():
        return kept
    doubled = kept.join(again, kept["doc_id"].eqNullSafe(again["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, again).unionByName(doubled)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def in_training_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the shares of the training mixture; those of a second epoch repeat."""
    return mixed(docs).select(docs.columns)


def as_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences of all documents and where in which shard they stand."""
    return sharded(docs)


STAGES = [
    ("language ID", in_known_language),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", in_training_shares),
    ("token shards", as_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
