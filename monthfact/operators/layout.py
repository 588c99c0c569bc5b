"""Table layout: compaction into fewer, larger files and Z-order clustering.

Clustering maps each clustering column to a bucket number of `bits` bits,
interleaves the bits into one Z-value, range-partitions on (month, Z-value) and
sorts within partitions. Each output file then covers a narrow range of every
clustering column, so the Parquet min/max statistics let a reader skip most
files for an equality filter on any one of them, not only the first.

Bucket numbers are ranks among approximate quantiles of all columns, computed in
one aggregate pass. Texts are ranked by their first bytes, so that any number of values keeps its order.
Null goes to bucket 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthfact.operators.table import (
    finish_swaps,
    overwrite_months,
    read_fact_table,
    table_exists,
)
from monthfact.schema import CODE, MONTH

# Files are sized by rows: about this many fact rows per output file.
DEFAULT_ROWS_PER_FILE = 1_000_000
# Bits of bucket number per clustering column (256 buckets each).
DEFAULT_BITS = 8
# Quantiles compared at a time when a value's bucket is looked up.
STEP = 16


def _number(df: DataFrame, c: str) -> Column:
    """The column as a number in its own order; a text by its first six bytes."""
    if isinstance(df.schema[c].dataType, T.StringType):
        first = F.hex(F.substring(F.col(c).cast("binary"), 1, 6))
        return F.conv(F.rpad(first, 12, "0"), 16, 10).cast("double")
    return F.col(c).cast("double")


def _bucket(value: Column, bounds: Sequence[float], top: int) -> Column:
    """The rank of a value among the bounds, spread over 1 to `top`; null is 0.

    Two steps of up to STEP comparisons find it. A column with few values needs the spread, as the highest bits lead.
    """
    groups = [bounds[i : i + STEP] for i in range(0, len(bounds), STEP)] or [[]]

    def below(limits: Column) -> Column:
        return F.size(F.filter(limits, lambda b: b < value))

    def doubles(values) -> Column:
        return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")

    group = below(doubles(g[-1] for g in groups[:-1]))
    within = below(F.get(F.array(*[doubles(g) for g in groups]), group))
    width = (top - 1) // max(len(bounds), 1)
    return F.when(value.isNull(), F.lit(0)).otherwise((group * STEP + within) * width + 1)


def interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Interleave the low `bits` bits of each bucket column into one long Z-value."""
    k = len(buckets)
    if k * bits > 63:
        raise ValueError("clustering columns x bits must not exceed 63")
    z = F.lit(0).cast("long")
    for j in range(bits):
        for i, b in enumerate(buckets):
            bit = F.shiftright(b.cast("long"), j).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, j * k + i))
    return z


def zorder_cluster(
    df: DataFrame,
    cols: Sequence[str] = (CODE, "Genero"),
    n_files: int | None = None,
    bits: int | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    lead: Sequence[str] = (MONTH,),
) -> DataFrame:
    """Rows range-partitioned and sorted on the `lead` columns then the Z-value of `cols`.

    The month leads because it is also the partition directory; the Z-value
    clusters municipality code and gender inside each month. `n_files` defaults
    to the row count divided by `rows_per_file`.
    """
    if bits is None:
        bits = max(1, min(DEFAULT_BITS, 63 // max(1, len(cols))))
    if n_files is None:
        n_files = max(1, math.ceil(df.count() / rows_per_file))
    n = (1 << bits) - 1
    shares = [i / n for i in range(1, n)]
    numbers = [_number(df, c) for c in cols]
    bounds = df.select(*[F.percentile_approx(v, shares, 10_000).alias(f"b{i}") for i, v in enumerate(numbers)]).first()
    buckets = [_bucket(v, sorted(set(own or [])), n) for v, own in zip(numbers, bounds)]
    zcol = interleave(buckets, bits).alias("_z")
    tagged = df.select(*[F.col(c) for c in df.columns], zcol)
    keys = [*lead, "_z"]
    return tagged.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys).drop("_z")


def compact_table(
    spark: SparkSession,
    path: str,
    months: Sequence[int] | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    cluster: Sequence[str] | None = None,
) -> None:
    """Rewrite the table (or only `months`) into about rows/`rows_per_file` files, rows unchanged.

    Range partitioning on the month (and the Z-value when `cluster` is given)
    gives each month a contiguous run of files of about the target size; a hot
    month is split over several files instead of one oversized task. The
    rewrite is a dynamic partition overwrite, so other months are untouched,
    and the old files are only replaced after every task has finished, so a
    lost executor's tasks can re-read them.
    """
    finish_swaps(spark, path)
    if not table_exists(spark, path):
        return
    table = read_fact_table(spark, path)
    if months is not None:
        if not months:
            return
        table = table.where(F.col(MONTH).isin(list(months)))
    total = table.count()
    if total == 0:
        return
    n_files = max(1, math.ceil(total / rows_per_file))

    def layout(rows: DataFrame) -> DataFrame:
        if cluster:
            return zorder_cluster(rows, cluster, n_files=n_files)
        return rows.repartitionByRange(n_files, MONTH).sortWithinPartitions(MONTH)

    overwrite_months(table, path, max_records_per_file=rows_per_file, layout=layout)
