"""The monthly rollup and the small reports over fact rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.functions import adjust_amount, cents, exact_amount, infer_gender, month_start
from monthfact.operators.conform import conform_reduced, is_pre_aggregated, project_payments, union_batches
from monthfact.schema import FACT_COLUMNS, GRAIN, MONTH, TOTAL_TYPE, UPLIFT_FACTOR, UPLIFT_SINCE


def monthly_rollup(
    payments: DataFrame, since: int = UPLIFT_SINCE, factor=UPLIFT_FACTOR, by: Sequence[str] = ()
) -> DataFrame:
    """Roll typed payment lines up to one fact row per month, municipality, state and inferred gender.

    total_beneficiarios counts lines with a payee id (a repeated id counts
    again; a null id is not counted but its amount is summed). Amounts are summed
    exactly as decimal(18,6) and rounded half up to cents once; the uplift is
    applied to the rounded group total. Null keys form their own groups.

    The aggregation is a partial (map-side) plus final hash aggregate, so a hot
    municipality is combined inside every map task before the shuffle. The date
    is derived after grouping, once per group. Columns named in `by` are extra
    leading grouping keys (for example the month of the file a line came from).
    """
    by = list(by)
    grouped = (
        payments.select(
            *by,
            F.col(MONTH),
            infer_gender("nome_favorecido").alias("Genero"),
            "nome_municipio",
            "Cod_Municipio_Siafi",
            "uf",
            "nis_favorecido",
            exact_amount("valor_parcela").alias("_amount"),
        )
        .groupBy(*by, MONTH, "Genero", "nome_municipio", "Cod_Municipio_Siafi", "uf")
        .agg(F.count("nis_favorecido").alias("total_beneficiarios"), F.sum("_amount").alias("_sum"))
    )
    total = cents("_sum")
    return grouped.select(
        *by,
        month_start(MONTH).alias("Data"),
        "Genero",
        MONTH,
        "nome_municipio",
        "Cod_Municipio_Siafi",
        "total_beneficiarios",
        "uf",
        total.alias("valor_total_pago"),
        adjust_amount(total, MONTH, since, factor).alias("valor_total_pago_novo"),
    )


def to_fact(df: DataFrame) -> DataFrame:
    """Route input by shape: conform pre-aggregated rows, roll raw lines up. The file name plays no part."""
    if is_pre_aggregated(df):
        return conform_reduced(df)
    return monthly_rollup(project_payments(df))


def batch_from_layouts(layouts: list[DataFrame]) -> DataFrame:
    """One fact batch: raw lines of every layout unioned and rolled up once, then pre-aggregated rows."""
    raw = [project_payments(df) for df in layouts if not is_pre_aggregated(df)]
    pre = [conform_reduced(df) for df in layouts if is_pre_aggregated(df)]
    parts = []
    if raw:
        parts.append(monthly_rollup(union_batches(raw)))
    parts.extend(pre)
    if not parts:
        raise FileNotFoundError("no fact files chosen in the landing area")
    return union_batches(parts).select(*FACT_COLUMNS)


def distinct_months(fact: DataFrame) -> DataFrame:
    """The months present in a batch, null included when present."""
    return fact.select(MONTH).distinct()


def filter_months(fact: DataFrame, months: Iterable[int]) -> DataFrame:
    """Rows of the given months; an empty list gives no rows. Prunes partitions on a partitioned table."""
    months = [int(m) for m in months]
    if not months:
        return fact.where(F.lit(False))
    return fact.where(F.col(MONTH).isin(months))


def control_totals(fact: DataFrame, months: Iterable[int] | None = None) -> DataFrame:
    """Per month: fact rows, summed beneficiaries and summed unadjusted total, newest month first."""
    if months is not None:
        fact = filter_months(fact, months)
    return (
        fact.groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("total_linhas_agregadas"),
            F.sum("total_beneficiarios").cast("long").alias("soma_beneficiarios"),
            F.sum("valor_total_pago").cast(TOTAL_TYPE).alias("soma_valor_pago"),
        )
        .orderBy(F.col(MONTH).desc())
    )


def sort_slice(fact: DataFrame) -> DataFrame:
    """Order rows by state, municipality name and gender, ascending with nulls last."""
    return fact.orderBy(
        F.col("uf").asc_nulls_last(), F.col("nome_municipio").asc_nulls_last(), F.col("Genero").asc_nulls_last()
    )


def preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first n fact rows ordered by the grain (nulls first), a top-n the optimizer runs as one pass."""
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in GRAIN]).limit(n).select(*FACT_COLUMNS)


__all__ = [
    "batch_from_layouts",
    "control_totals",
    "distinct_months",
    "filter_months",
    "monthly_rollup",
    "preview",
    "sort_slice",
    "to_fact",
]
