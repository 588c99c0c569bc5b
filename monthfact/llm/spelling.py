"""Spelling variants: which words of a corpus are one letter away from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter makes them equal. They are found by asymmetric
chunks. The shorter word (either of two equally long ones) is cut into two halves. One edit leaves one of these chunks
whole, and of the other chunk it leaves the half before or behind it. The chunk is therefore looked up together with
that piece, which keeps the groups of words with one key small even for short and common beginnings. The other word
contributes the pieces at all positions where they can stand: its own, or shifted by one if it is a letter
longer. Pairs that meet are compared exactly.

A word's form is the most frequent near word that occurs at least five times as often, and its root is the end of the
chain of forms. Null and empty texts have no words; repeated documents count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfact.llm.tables import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
GAP = re.compile("[^A-Za-zÀ-ÿ]")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5  # how many times as frequent a word's form is at least

SLICE = 1 << 20  # characters of a text searched at a time
COUNTED = 1 << 24  # characters whose words are counted in memory before the counts are passed on


def letter_runs(text: str | None) -> Iterator[list[str]]:
    """The maximal runs of letters of a text, in lists of a bounded slice each."""
    start, text = 0, text or ""
    while start < len(text):
        gap = GAP.search(text, min(start + SLICE, len(text)))
        stop = gap.start() if gap else len(text)
        yield LETTERS.findall(text, start, stop)
        start = stop


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often every word occurs: runs of letters with A to Z in lower case, of MIN_LETTERS or more."""

    def counted(runs: Counter) -> pa.RecordBatch:
        long = [(w, n) for w, n in runs.items() if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays(
            [pa.array([w.translate(UPPER) for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())],
            names=["word", "n"])

    def count(batches):
        runs, read = Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                for found in letter_runs(text):
                    runs.update(found)
                    read += min(len(text), SLICE)
                    if read > COUNTED:
                        yield counted(runs)
                        runs, read = Counter(), 0
        yield counted(runs)

    return (docs.select(text).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _keys(length: Column) -> Column:
    """Keys of a word seen as one of `length` letters: all of it except one quarter, for each of the four.

    The quarters are the halves of the two chunks.
    """
    word = F.col("word")
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[
        F.xxhash64(length, F.lit(i), F.substring(word, F.lit(1), cuts[i].cast("int")),
                   F.substring(word, (F.length(word) - (length - cuts[i + 1]) + 1).cast("int"), F.length(word)))
        for i in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of words that are one edit apart, each pair once, with the counts n_a and n_b."""
    length = F.length("word").cast("long")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_keys(length)).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"),
                         F.explode(F.concat(_keys(length), _keys(length - 1))).alias("key"))
    met = chunks.join(grams, "key").where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b", "n_a", "n_b").distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root): the last word of every chain of forms. Each round doubles the steps taken."""
    linked = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(linked.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        linked = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return linked


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of MIN_COUNT occurrences or more with its form and root.

    Columns: word, form (null if none), root (the word itself if it has no form), n, n_near (near words), form_n.
    """
    words = stored(word_counts(docs, text).where(F.col("n") >= MIN_COUNT), "spelling-words")
    pairs = near_words(words)
    sides = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = sides.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")),
        "spelling-forms")
    roots = _followed(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
