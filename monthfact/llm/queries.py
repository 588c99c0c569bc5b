"""Named jobs `(spark, base_dir) -> DataFrame` over a folder with the tables of a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.llm import (
    benchmark_leaks,
    byte_bpe,
    license_scan,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    shards,
    toxicity,
)
from monthfact.llm.tables import corpus_table

N_SHARDS = 8
GOOD_QUALITY = 0.7
TOXIC = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def text_sha256(text) -> F.Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that occur earlier in the corpus."""
    kept = repeated_passages.without_repeated_passages(corpus_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", text_sha256("kept_text").alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and which rules the others break."""
    return quality_rules.judged_documents(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")


def quality_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, with the labels' held-out part kept out of training."""
    return quality_model.quality_scores(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"),
    ).withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def byte_balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, for shards of nearly equal bytes."""
    placed = shards.byte_shards(corpus_table(spark, base_dir, "documents"), N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, with the labels' held-out part kept out of training."""
    return toxicity.toxicity_scores(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"),
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents contain, and where."""
    return benchmark_leaks.benchmark_leaks(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document, by position."""
    return secret_scan.scanned_documents(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal")


def rank_file() -> bytes:
    """The tokenizer's ranks, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = rank_file()
    encoded = byte_bpe.encoded_documents(corpus_table(spark, base_dir, "documents"), ranks, ["doc_id"]).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"))
    decoded = byte_bpe.decoded_documents(encoded, ranks, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", text_sha256("text_bytes").alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(corpus_table(spark, base_dir, "documents"))


def licenses_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    return license_scan.license_labels(corpus_table(spark, base_dir, "documents"))
