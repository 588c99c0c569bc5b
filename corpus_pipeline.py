"""The cleaning pipeline of a text corpus: stages that each read what the stage before has kept.

STAGES names them in order. Every stage takes (spark, docs, base_dir) and returns
a DataFrame that is written as Parquet and read again as the next stage's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.llm.benchmark_leaks import SHINGLE, benchmark_leaks
from monthfact.llm.byte_bpe import encoded_documents
from monthfact.llm.near_duplicates import near_duplicate_classes
from monthfact.llm.queries import TOXIC, rank_file
from monthfact.llm.secret_scan import redacted_documents
from monthfact.llm.tables import corpus_table, ship_code, stored
from monthfact.llm.toxicity import toxicity_scores


def without_toxic_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity score rejects go."""
    ship_code(spark)
    scores = toxicity_scores(docs, corpus_table(spark, base_dir, "labels"))
    return _without(docs, scores.where(F.col("score") >= TOXIC))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id stays."""
    ship_code(spark)
    return _without(docs, near_duplicate_classes(docs).where("class_id <> doc_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go; an item of fewer than five words, such as 'Yes', removes none."""
    ship_code(spark)
    found = benchmark_leaks(docs, corpus_table(spark, base_dir, "benchmark"))
    return _without(docs, found.where(F.col("n_words") >= SHINGLE))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document stays; secrets in its text are replaced by a mark."""
    ship_code(spark)
    return redacted_documents(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document's text."""
    ship_code(spark)
    return encoded_documents(docs, rank_file(), ["doc_id", "lang", "source"])


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among the rejected ones; null ids stay."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected-documents"), "doc_id", "left_anti")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_items),
    ("secrets", without_secrets),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
