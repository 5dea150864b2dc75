"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page or query.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.byte_pairs import decode_ids, encode_texts
from sanitas.llm.decontamination import benchmark_hits
from sanitas.llm.extraction import extract_pages
from sanitas.llm.language import held_out, predict, train
from sanitas.llm.line_dedup import remove_repeated_lines
from sanitas.llm.mixing import mix
from sanitas.llm.passage_dedup import remove_repeated_passages
from sanitas.llm.ranked_search import best_documents
from sanitas.llm.simhash import near_duplicates
from sanitas.llm.substring_dedup import remove_repeated_bytes
from sanitas.llm.token_shards import write_token_shards
from sanitas.llm.vector_search import top_k


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    return remove_repeated_bytes(_table(spark, data_dir, "documents"), 400).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of how many items."""
    return benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that an earlier one has."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), 20).drop("kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without runs of two or more lines, and without single lines of 20 or
    more words, that an earlier one has. Short lines that are common on their own stay."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"), min_lines=2, min_words=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; ``held_out`` ones took no part in training."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = train(docs.where("NOT held_out AND doc_id IS NOT NULL"))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every vector whose id 20 divides."""
    return top_k(_table(spark, data_dir, "embeddings"), k=20, every=20)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_pages(_table(spark, data_dir, "pages"))


#: Shares of the training mixture by domain and language: English is half of it. Sources
#: have equal shares of their language.
MIXTURE = {("src", "en"): 6.0, ("src", "de"): 2.0, ("src", "fr"): 2.0, ("src", "es"): 2.0}


def mixed(docs: DataFrame, max_epochs: int = 2) -> DataFrame:
    """``docs`` (with lang and source) in the shares of the training mixture. A source's
    name is that of its domain and a number."""
    levels = {"domain": F.regexp_extract("source", r"^\D*", 0), "lang": F.col("lang"), "source": F.col("source")}
    return mix(docs, levels, MIXTURE, budget_share=0.9, max_epochs=max_epochs)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of each epoch of the training mixture."""
    return mixed(_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "epoch")


def sharded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the shards of ``docs`` and list their sequences. The vocabulary lies in the
    folder ``tokenizer_dir``, by default the one that TOKENIZER_DIR names."""
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return write_token_shards(docs, vocabulary)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token sequences of all documents and where in which shard they stand."""
    return sharded(_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each document and the text that they decode to, as digests. The
    tokenizer's file lies in the folder ``tokenizer_dir``, by default the one that
    TOKENIZER_DIR names."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    encoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
