"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """The first k rows of each group under `order`, numbered 1..k in `rank_col`.

    Two stages keep a large group from landing in one task: rows are first
    ranked inside (group, hash bucket) and cut to k per bucket, then the at most
    `spread` x k survivors of each group are ranked again. The result is exact
    because every global top-k row is in its bucket's top k. `order` must be a
    total order (end it with a unique column) for the numbering to be stable.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(spread))
    staged = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    local = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
