"""Toxicity scores by weak supervision.

Many simple voters look at a document: each entry of a lexicon votes when the
document has that word or word beginning (inflected forms share a beginning),
and a few pattern voters watch shouting, punctuation and masked words. The
lexicon is a short general list plus the entries that labelled toxic documents
contain far more often than others.

A generative model then estimates how often each voter speaks up on toxic and on
other documents, and how strongly voters move together given the class, so that
voters that say the same thing share one voice. Known labels enter as one more,
very reliable voter. Its posterior labels train a linear classifier over the
votes, which scores every document, labelled or not. A score of one half means that
passing the document costs as much as rejecting it, a missed toxic one counting MISS_COST times.

Lexicon, label model and classifier learn from at most `max_rows` labelled
documents outside the held-out part; null labels are ignored. Null and empty
texts have no votes and are scored by the classifier's constant. Without labels
the general list alone is used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.tables import held_out
from monthfact.llm.text_stats import text_bytes
from monthfact.llm.words import Words, plain_words, text_blocks

MAX_TRAINING_ROWS = 30_000
MAX_ENTRIES = 400  # learned lexicon entries
MIN_DOCUMENTS = 3  # toxic documents that must have an entry
MIN_LIFT = 10.0  # how much more frequent an entry is in toxic documents
BEGINNINGS = (4, 5, 6, 8)  # bytes of a word that stand for its inflected forms
LABEL_ACCURACY = 0.995
MISS_COST = 2.5  # a missed toxic document weighs as much as this many false alarms
PATTERNS = 4

# Insults of everyday language, in English, Spanish, French and German.
GENERAL = """idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown imbecile jerk
    idiota imbécil estúpido basura asqueroso payaso inútil
    imbécile stupide ordure minable dégoûtant crétin débile
    dumm dummkopf abschaum widerlich trottel wertlos erbärmlich""".split()


def _terms(w: Words) -> list[np.ndarray]:
    """Hashes of every word and of its beginnings; short words have no shorter beginning."""
    found = [w.hashes()]
    for k in BEGINNINGS:
        found.append(np.where(w.ends - w.starts > k, w.span_hashes(w.starts, np.minimum(w.starts + k, w.ends))
                              ^ np.uint64(k), found[0]))
    return found


def _patterns(texts: pa.Array) -> np.ndarray:
    """Votes of the pattern voters: shouting, many marks, many symbols, few words."""
    n = text_bytes(texts)
    chars = np.maximum(n["word_chars"], 1)
    return np.column_stack([n["n_upper"] > 0.3 * chars, n["n_marks"] > 0.15 * chars,
                            n["n_symbols"] > 0.05 * chars, n["word_chars"] < 200])


@dataclass
class Votes:
    """Which voters speak up on which row of a block."""

    rows: np.ndarray
    voters: np.ndarray


def votes(texts: pa.Array, lexicon: np.ndarray) -> Votes:
    """Votes of the lexicon entries (sorted hashes) and, numbered after them, of the patterns."""
    w = plain_words(texts)
    rows, n_voters = w.rows(), len(lexicon) + PATTERNS
    pairs = []
    for term in _terms(w):
        near = np.minimum(np.searchsorted(lexicon, term), len(lexicon) - 1)
        hit = np.flatnonzero(lexicon[near] == term)
        pairs.append(rows[hit] * n_voters + near[hit])
    row, pattern = np.nonzero(_patterns(texts))
    pairs.append(row * n_voters + len(lexicon) + pattern)
    found = np.unique(np.concatenate(pairs))
    return Votes(found // n_voters, found % n_voters)


def learned_entries(labelled: DataFrame, text: str) -> np.ndarray:
    """Hashes of words and beginnings that are typical of toxic documents."""

    def count(batches):
        for block in text_blocks(batches, text):
            w = plain_words(block.column(text))
            toxic = block.column("_label").to_numpy()
            rows = np.tile(w.rows(), 1 + len(BEGINNINGS))
            terms = np.concatenate(_terms(w))
            order = np.lexsort((rows, terms))
            rows, terms = rows[order], terms[order]
            once = np.ones(len(terms), bool)
            once[1:] = (np.diff(rows) != 0) | (terms[1:] != terms[:-1])
            rows, terms = rows[once], terms[once]
            new = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
            n = np.diff(np.append(new, len(terms)))
            bad = np.add.reduceat(toxic[rows], new) if len(new) else n
            yield pa.RecordBatch.from_arrays([pa.array(terms[new].view(np.int64)), pa.array(bad.astype(np.int64)),
                                              pa.array(n - bad)], names=["term", "toxic", "other"])

    n_toxic, n_rows = labelled.agg(F.sum("_label"), F.count(F.lit(1))).first()
    n_toxic = n_toxic or 0
    rate = F.col("toxic") / F.lit(max(n_toxic, 1))
    lift = rate / ((F.col("other") + 0.5) / F.lit(n_rows - n_toxic + 1))
    counted = labelled.mapInArrow(count, "term bigint, toxic bigint, other bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    chosen = (counted.where((F.col("toxic") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT))
              .orderBy(F.desc(F.col("toxic") * F.log(lift)), "term").limit(MAX_ENTRIES).toPandas())
    return chosen["term"].to_numpy(np.int64).view(np.uint64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(x: np.ndarray, labels: np.ndarray, steps: int = 10) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes (0/1), by expectation maximisation."""
    known = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
    posterior = _sigmoid(known)
    for _ in range(steps):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        toxic = (posterior @ x + 0.1) / (posterior.sum() + 1)
        other = ((1 - posterior) @ x + 0.1) / ((1 - posterior).sum() + 1)
        # Voters that move together within the classes share one voice.
        rest = x - np.outer(posterior, toxic) - np.outer(1 - posterior, other)
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        together = np.clip(rest.T @ rest / len(x) / np.outer(spread, spread), 0, 1)
        voice = 1 / np.maximum(np.where(together > 0.2, together, 0).sum(0), 1)
        speaks, silent = np.log(toxic / other), np.log((1 - toxic) / (1 - other))
        posterior = _sigmoid(known + np.log(share / (1 - share)) + x @ (voice * (speaks - silent)) + voice @ silent)
    return posterior


def linear_classifier(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights and, last, the constant of a ridge logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge),
                               x.T @ (target - p) - ridge * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Every document's id, whether it is held out of training, and its `score` from 0 to 1."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull() & ~held_out(doc_id))
              .groupBy(doc_id).agg(F.max(label).cast("long").alias("_label"))
              .orderBy(F.xxhash64(doc_id), doc_id).limit(max_rows))
    labelled = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(text, "_label")
    general = plain_words(pa.array(GENERAL)).hashes()
    lexicon = np.union1d(general, learned_entries(labelled, text))
    n_voters = len(lexicon) + PATTERNS

    def vote(batches):
        for block in text_blocks(batches, text):
            v = votes(block.column(text), lexicon)
            ends = np.searchsorted(v.rows, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("_label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(v.voters))],
                names=["label", "voters"])

    sample = labelled.mapInArrow(vote, "label bigint, voters array<bigint>").toPandas()
    x = np.zeros((len(sample), n_voters))
    for row, voters in enumerate(sample["voters"]):
        x[row, voters] = 1
    if len(sample):
        weights = linear_classifier(x, label_model(x, sample["label"].to_numpy(float)))
        weights[-1] += np.log(MISS_COST)
    else:
        weights = np.append(np.isin(lexicon, general) * 2.0, [0.0] * PATTERNS + [-2.0])

    def score(batches):
        for block in text_blocks(batches, text):
            v = votes(block.column(text), lexicon)
            total = np.bincount(v.rows, weights[v.voters], block.num_rows) + weights[-1]
            yield pa.RecordBatch.from_arrays([block.column(doc_id), pa.array(_sigmoid(total))],
                                             names=[doc_id, "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")
    return scored.select(doc_id, held_out(doc_id).alias("held_out"), "score")
