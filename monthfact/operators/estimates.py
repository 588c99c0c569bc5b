"""Approximate and sampled views of raw payment lines: sketches, quantiles, a stratified sample.

These are built on Spark's own sketch aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), which merge partial sketches across
map tasks, so a hot state or month never gathers its lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfact.operators.joins import broadcast_if_small
from monthfact.functions import first_name
from monthfact.schema import MONTH

NIS = "nis_favorecido"


def approx_distinct_payees(lines: DataFrame, keys: Sequence[str] = ("uf", MONTH), rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payees per group (HyperLogLog++, relative standard deviation `rsd`).

    Only groups with at least one payee id are returned.
    """
    return (
        lines.groupBy(*keys)
        .agg(F.count(NIS).alias("_ids"), F.approx_count_distinct(NIS, rsd).cast("double").alias("pessoas_estimadas"))
        .where(F.col("_ids") > 0)
        .drop("_ids")
    )


def approx_amount_quantiles(
    lines: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per month, amounts at the given quantiles; each is an observed amount with rank error <= 1/accuracy."""
    names = [f"p{round(p * 100)}" for p in probs]
    g = (
        lines.where(F.col("valor_parcela").isNotNull())
        .groupBy(MONTH)
        .agg(F.percentile_approx("valor_parcela", list(probs), accuracy).alias("_q"))
    )
    return g.select(MONTH, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_first_names(lines: DataFrame, k: int = 50, floor_share: float = 0.01) -> DataFrame:
    """First names on the most lines: up to k names, each on at least `floor_share` of named lines.

    Counts come from one aggregation with map-side combining, so they are exact;
    every name above 1/k of the lines is among the k kept, and no name below
    the floor is reported. The total of named lines is a scalar subquery over
    the same counts, whose shuffle Spark reuses, so the lines are read once.
    """
    names = lines.where(F.col("nome_favorecido").isNotNull()).select(
        F.upper(first_name("nome_favorecido")).alias("primeiro_nome")
    )
    counts = names.groupBy("primeiro_nome").agg(F.count(F.lit(1)).alias("linhas_estimadas"))
    total = counts.select(F.sum("linhas_estimadas")).scalar()
    heavy = counts.where(F.col("linhas_estimadas") >= total * F.lit(floor_share))
    return heavy.orderBy(F.col("linhas_estimadas").desc(), F.col("primeiro_nome")).limit(k)


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float = 0.01,
    seed: int = 17,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Exactly max(1, ceil(n x fraction)) rows drawn uniformly without replacement from each stratum.

    A row's random number is a hash of the seed and of the columns in `identity`
    (all columns when none are named), so a seed gives the same sample however
    the input is split into tasks. A stratum keeps its rows with the smallest
    numbers. One counting pass over (stratum, bin of numbers) finds the bin that
    holds each stratum's cut; rows below it are kept and rows above it dropped
    where they are read, against that small table, and only the rows of the one
    bin are ranked.
    """
    cols = df.columns
    number = F.xxhash64(F.lit(seed), *(identity or cols))
    tagged = df.select("*", F.struct(*strata).alias("_s"), number.alias("_u"),
                       F.shiftrightunsigned(number, 52).alias("_bin"))  # 4096 bins
    counts = tagged.groupBy("_s", "_bin").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy("_s")
    upto = whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = counts.select(
        "_s", F.col("_bin").alias("_cut_bin"), "_c", F.sum("_c").over(upto).alias("_cum"),
        F.greatest(F.lit(1), F.ceil(F.sum("_c").over(whole) * F.lit(fraction))).alias("_k"),
    ).where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        "_s", "_cut_bin", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    rows = tagged.join(broadcast_if_small(cut), "_s").where("_bin <= _cut_bin")
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_u"))
    at_cut = rows.where("_bin = _cut_bin").withColumn("_r", rank).where("_r <= _need")
    return rows.where("_bin < _cut_bin").select(*cols).unionByName(at_cut.select(*cols))
