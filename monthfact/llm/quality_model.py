"""A quality score from gradient-boosted trees over document statistics.

Spark trains the trees on binned (histogram) statistics of labelled documents
outside the held-out part. The trees are then flattened into a few arrays and
every document is scored by walking all documents of a batch down each tree at
once in numpy. The score is the model's probability of label 1.

Texts may be null or empty: their statistics are zero and they are scored like
any other. Repeated labels of a document count once each; null labels are
ignored. Without labels of both kinds there is nothing to learn and every
document gets the share of label 1 among the labels, or 0.5 without any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.llm.tables import held_out, stored
from monthfact.llm.text_stats import COUNTS, document_stats
from monthfact.sources.tables import fresh_location

TREES = 20
DEPTH = 4
BINS = 64
MAX_TRAINING_ROWS = 100_000  # labelled documents used for training, chosen by a hash of the id

PER_CHAR = ["n_symbols", "n_upper", "n_digits", "n_marks"]
PER_WORD = ["word_chars", "n_repeat_words", "n_distinct_words", "n_short_words", "n_symbols", "n_marks", "n_upper"]
FEATURES = (["log_words", "log_lines", "dup_lines"] + [f"{c}_per_char" for c in PER_CHAR]
            + [f"{c}_per_word" for c in PER_WORD])


def with_features(stats: DataFrame) -> DataFrame:
    """The shares of FEATURES from the counts of a text; all zero for an empty one."""
    def ratio(part, whole):
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return stats.withColumns({
        "log_words": F.log1p("n_words"), "log_lines": F.log1p("n_lines"), "dup_lines": ratio("n_dup_lines", "n_lines"),
        **{f"{c}_per_char": ratio(c, "word_chars") for c in PER_CHAR},
        **{f"{c}_per_word": ratio(c, "n_words") for c in PER_WORD},
    })


@dataclass
class FlatTrees:
    """All trees as arrays over their nodes; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # weighted prediction of each node
    roots: np.ndarray
    depth: int
    prior: float = 0.5

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        if not len(self.roots):
            return np.full(len(x), self.prior)
        rows = np.arange(len(x))
        total = np.zeros(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-2 * total))


def flatten(model) -> FlatTrees:
    """Arrays of a trained model, from the node table that Spark saves with it (2^(DEPTH+1) rows a tree at most)."""
    spark = SparkSession.active()
    path = fresh_location(spark, "quality-trees")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.featureIndex",
        F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    ).toPandas().sort_values(["treeID", "id"], ignore_index=True)
    roots = np.flatnonzero(nodes.id == 0)
    root = roots[nodes.treeID]
    own = np.arange(len(nodes))
    leaf = nodes.leftChild.to_numpy() < 0
    return FlatTrees(
        feature=np.where(leaf, 0, nodes.featureIndex),
        threshold=nodes.threshold.fillna(0.0).to_numpy(),
        left=np.where(leaf, own, root + nodes.leftChild),
        right=np.where(leaf, own, root + nodes.rightChild),
        value=nodes.prediction.to_numpy() * np.array(model.treeWeights)[nodes.treeID],
        roots=roots,
        depth=model.getMaxDepth(),
    )


def train(featured: DataFrame, labels: DataFrame, doc_id: str, label: str,
          max_rows: int = MAX_TRAINING_ROWS) -> FlatTrees:
    """Train on at most `max_rows` labelled documents outside the held-out part."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull() & ~held_out(doc_id))
              .groupBy(doc_id).agg(F.max(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64(doc_id), doc_id).limit(max_rows))
    rows = stored(featured.join(F.broadcast(chosen), doc_id).select("_label", *FEATURES), "quality-training")
    found = rows.groupBy("_label").count().collect()
    if len(found) < 2:
        share = found[0]["_label"] if found else 0.5
        empty = np.zeros(0, np.int64)
        return FlatTrees(empty, empty, empty, empty, empty, empty, 0, share)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows)
    return flatten(GBTClassifier(labelCol="_label", featuresCol="_features", maxIter=TREES, maxDepth=DEPTH,
                                 maxBins=BINS, stepSize=0.3, seed=1).fit(vectors))


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality") -> DataFrame:
    """Every document's id, whether it is held out of training, and its `score`."""
    featured = with_features(stored(document_stats(docs, [doc_id], text), "quality-stats"))
    trees = train(featured, labels, doc_id, label)

    def score(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy() for c in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), pa.array(trees.probability(x))],
                                             names=[doc_id, "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = featured.select(doc_id, *FEATURES).mapInArrow(score, f"`{doc_id}` {kind}, score double")
    return scored.select(doc_id, held_out(doc_id).alias("held_out"), "score")
