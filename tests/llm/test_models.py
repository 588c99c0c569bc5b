"""Held-out accuracy of the trained scores, and the pipeline's stages one after another."""

from __future__ import annotations

import importlib.util

import pytest
from pyspark.sql import functions as F

from monthfact.llm.quality_model import quality_scores
from monthfact.llm.tables import corpus_table
from monthfact.llm.toxicity import toxicity_scores


@pytest.mark.parametrize("score, label, threshold, least", [
    (quality_scores, "quality", 0.7, 0.95), (toxicity_scores, "toxic", 0.3, 0.95)])
def test_held_out_accuracy(spark, sf01, score, label, threshold, least):
    labels = corpus_table(spark, sf01.replace("sf0.01", "sf0.1"), "labels")
    docs = corpus_table(spark, sf01.replace("sf0.01", "sf0.1"), "documents")
    scored = score(docs, labels).join(labels, "doc_id").where("held_out")
    right = F.avg(((F.col("score") >= threshold).cast("int") == F.col(label)).cast("int"))
    assert scored.agg(right).first()[0] >= least


def test_most_toxic_documents_are_caught(spark, sf01):
    labels = corpus_table(spark, sf01.replace("sf0.01", "sf0.1"), "labels")
    docs = corpus_table(spark, sf01.replace("sf0.01", "sf0.1"), "documents")
    scored = toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out")
    caught = {r["toxic"]: r["share"] for r in scored.where("toxic is not null").groupBy("toxic").agg(
        F.avg((F.col("score") >= 0.3).cast("int")).alias("share")).collect()}
    assert caught[1] >= 0.9 and caught[0] <= 0.02


@pytest.mark.parametrize("score", [quality_scores, toxicity_scores])
def test_scores_without_labels(corpus, odd_texts, score):
    docs = corpus(odd_texts)
    no_labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    scores = [r.score for r in score(docs, no_labels).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)


def test_pipeline_stages_take_effect(spark, sf001):
    if importlib.util.find_spec("corpus_pipeline") is None:
        pytest.skip("the pipeline script is not beside the library")
    import corpus_pipeline

    docs, counts = corpus_table(spark, sf001, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf001)
        counts.append(kept.count())
        if name != "token_ids":
            assert kept.columns == docs.columns
            docs = kept
    assert docs.count() == counts[-1] and counts == sorted(counts, reverse=True) and counts[0] < 200
