"""Quality rules whose cut-offs follow the data instead of being fixed.

Each document gets a few shares (symbols, capitals, repeated words and so on).
For every language and source a mergeable quantile sketch per share gives its
median and quartile, and a document fails where a share lies far outside its own
group: beyond the median plus `reach` times the distance from the median to the
quartile, but never closer to the median than the share's least distance, so
that groups of near-identical documents do not reject ordinary ones. Groups with
fewer than `min_group` documents use the merged sketches of their language, and
small languages those of all documents. Sketches are built inside every task and
merged, so one source may hold any part of the rows.

Null languages and sources form groups of their own. Documents without words
fail the base rules. Repeated rows are judged like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.tables import stored
from monthfact.llm.text_stats import document_stats
from monthfact.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 200
REACH = 6.0


def _share(part: str, whole: str) -> F.Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


# name: (part, whole, side on which a document can fail, least distance from the median)
SHARES = {
    "symbols": ("n_symbols", "word_chars", 1, 0.05),
    "symbols_per_word": ("n_symbols", "n_words", 1, 0.25),
    "capitals": ("n_upper", "word_chars", 1, 0.20),
    "marks": ("n_marks", "word_chars", 1, 0.10),
    "digits": ("n_digits", "word_chars", 1, 0.20),
    "repeated_words": ("n_repeat_words", "n_words", 1, 0.35),
    "repeated_lines": ("n_dup_lines", "n_lines", 1, 0.50),
    "distinct_words": ("n_distinct_words", "n_words", -1, 0.35),
    "word_length": ("word_chars", "n_words", 1, 4.0),
}


def base_failed() -> F.Column:
    """Too few words, or more than half of the words in repeated 3-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _limits(level: DataFrame, suffix: str, keys: list[str], reach: float) -> DataFrame:
    """The limit of every share from the sketches of one level, and how many documents they saw."""
    limits = []
    for name, (_, _, side, least) in SHARES.items():
        middle = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
        quartile = F.kll_sketch_get_quantile_double(name, F.lit(0.75 if side > 0 else 0.25))
        limits.append((middle + side * F.greatest(reach * F.abs(quartile - middle), F.lit(least)))
                      .alias(f"{name}{suffix}"))
    return level.select(*keys, F.col("n_docs").alias(f"n_docs{suffix}"), *limits)


def adaptive_limits(stats: DataFrame, lang: str = "lang", source: str = "source",
                    min_group: int = MIN_GROUP, reach: float = REACH) -> DataFrame:
    """One row per language and source: `<share>_limit` columns from the smallest group that is large enough."""
    sketches = stored(
        stats.where("n_words > 0").groupBy(lang, source).agg(
            F.count(F.lit(1)).alias("n_docs"),
            *[F.kll_sketch_agg_double(_share(part, whole)).alias(name) for name, (part, whole, _, _) in SHARES.items()]),
        "quality-sketches")
    merged = [F.sum("n_docs").alias("n_docs"), *[F.kll_merge_agg_double(name).alias(name) for name in SHARES]]
    own = _limits(sketches, "_own", [lang, source], reach)
    by_lang = _limits(sketches.groupBy(lang).agg(*merged), "_lang", [F.col(lang).alias("_l")], reach)
    overall = _limits(sketches.agg(*merged), "_all", [], reach)
    joined = own.join(F.broadcast(overall)).join(by_lang, F.col(lang).eqNullSafe(F.col("_l")), "left")
    return joined.select(lang, source, *[
        F.when(F.col("n_docs_own") >= min_group, F.col(f"{name}_own"))
        .when(F.col("n_docs_lang") >= min_group, F.col(f"{name}_lang"))
        .otherwise(F.col(f"{name}_all")).alias(f"{name}_limit") for name in SHARES])


def judged_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                     source: str = "source", min_group: int = MIN_GROUP, reach: float = REACH) -> DataFrame:
    """Every document with its counts, `base_failed`, `broken_rules` (names) and `kept`."""
    stats = stored(document_stats(docs, [doc_id, lang, source], text), "quality-stats")
    limits = adaptive_limits(stats, lang, source, min_group, reach)
    limits = broadcast_if_small(limits.withColumnsRenamed({lang: "_lang", source: "_source"}))
    joined = stats.join(
        limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    broken = [F.when(side * _share(part, whole) > side * F.col(f"{name}_limit"), F.lit(name))
              for name, (part, whole, side, _) in SHARES.items()]
    return joined.withColumn("base_failed", base_failed()).withColumn(
        "broken_rules", F.array_compact(F.array(*broken))).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop(
        "_lang", "_source", *[f"{name}_limit" for name in SHARES])
