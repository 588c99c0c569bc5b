"""Reports over fact rows and raw payment lines: totals, shares, changes, rankings, cubes.

Fact rows are already aggregated to month x municipality x gender, so their
size is bounded by the number of months times municipalities, whatever the
volume of raw payments; windows over them are partitioned by state, month or
municipality and stay small. Reports over raw lines aggregate with map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfact.functions import add_months, exact_amount, total_cents, valid_month
from monthfact.operators.joins import broadcast_if_small
from monthfact.operators.ranking import top_k_per_group
from monthfact.schema import CODE, MONTH, TOTAL_TYPE


def _money_sum(c: str):
    return F.sum(c).cast(TOTAL_TYPE)


def totals_by_state_month(fact: DataFrame) -> DataFrame:
    """Per state (as spelled) and month: fact rows, beneficiaries, totals before and after the uplift."""
    return fact.groupBy("uf", MONTH).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("total_beneficiarios").cast("long").alias("beneficiarios"),
        _money_sum("valor_total_pago").alias("valor"),
        _money_sum("valor_total_pago_novo").alias("valor_novo"),
    )


def totals_by_region_month(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Per macro-region and month, the region found through the state dimension (upper-cased state)."""
    dim = broadcast_if_small(states.select(F.col("uf").alias("_uf"), "regiao"))
    joined = fact.join(dim, F.upper(fact["uf"]) == dim["_uf"], "left")
    return joined.groupBy("regiao", MONTH).agg(
        F.sum("total_beneficiarios").cast("long").alias("beneficiarios"),
        _money_sum("valor_total_pago").alias("valor"),
        _money_sum("valor_total_pago_novo").alias("valor_novo"),
    )


def _gender_sum(c: str, gender: str):
    return F.sum(F.when(F.col("Genero") == gender, F.col(c)))


def gender_share_by_municipality(fact: DataFrame) -> DataFrame:
    """Per municipality and month: beneficiaries of each inferred gender and the female share."""
    g = (
        fact.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull())
        .groupBy(CODE, MONTH)
        .agg(
            F.coalesce(_gender_sum("total_beneficiarios", "Feminino"), F.lit(0)).cast("long").alias("feminino"),
            F.coalesce(_gender_sum("total_beneficiarios", "Masculino"), F.lit(0)).cast("long").alias("masculino"),
        )
    )
    total = F.col("feminino") + F.col("masculino")
    return g.withColumn(
        "participacao_feminina", F.when(total != 0, F.col("feminino").cast("double") / total.cast("double"))
    )


def month_over_month_change(fact: DataFrame) -> DataFrame:
    """Per municipality and valid month: total paid, the previous calendar month's total and the change.

    A gap in a municipality's months gives a null previous value.
    """
    totals = (
        fact.where(F.col(CODE).isNotNull() & valid_month(MONTH))
        .groupBy(CODE, MONTH)
        .agg(_money_sum("valor_total_pago").alias("valor"))
    )
    w = Window.partitionBy(CODE).orderBy(MONTH)
    follows = add_months(F.lag(MONTH).over(w), 1) == F.col(MONTH)
    out = totals.withColumn("valor_anterior", F.when(follows, F.lag("valor").over(w)))
    return out.withColumn("variacao", F.col("valor") - F.col("valor_anterior"))


def uplift_impact_by_month(fact: DataFrame) -> DataFrame:
    """Per month: totals before and after the uplift and what the uplift adds."""
    g = fact.groupBy(MONTH).agg(
        _money_sum("valor_total_pago").alias("valor"), _money_sum("valor_total_pago_novo").alias("valor_novo")
    )
    return g.withColumn("acrescimo", F.col("valor_novo") - F.col("valor"))


def top_municipalities_by_amount(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k municipalities with the largest total paid in each month (ties: smaller code first)."""
    per = (
        fact.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull())
        .groupBy(MONTH, CODE)
        .agg(_money_sum("valor_total_pago").alias("valor"))
        .where(F.col("valor").isNotNull())
    )
    top = top_k_per_group(per, [MONTH], [F.col("valor").desc(), F.col(CODE).asc()], k, "rank")
    return top.select(MONTH, "rank", CODE, "valor")


def rank_municipalities_within_state(fact: DataFrame, municipalities: DataFrame, month: int) -> DataFrame:
    """Municipalities of one month ranked by beneficiaries inside their state; ties share a rank."""
    per = (
        fact.where((F.col(MONTH) == month) & F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.sum("total_beneficiarios").cast("long").alias("beneficiarios"))
    )
    dim = broadcast_if_small(municipalities.select(CODE, "uf"))
    joined = per.join(dim, CODE, "inner")
    w = Window.partitionBy("uf").orderBy(F.col("beneficiarios").desc())
    return joined.select("uf", CODE, "beneficiarios", F.rank().over(w).cast("int").alias("posicao"))


def year_to_date_totals(fact: DataFrame) -> DataFrame:
    """Per state and valid month: adjusted total and its running sum within the calendar year."""
    per = (
        fact.where(F.col("uf").isNotNull() & valid_month(MONTH))
        .groupBy("uf", MONTH)
        .agg(F.coalesce(_money_sum("valor_total_pago_novo"), F.lit(0).cast(TOTAL_TYPE)).alias("valor_novo"))
    )
    w = (
        Window.partitionBy("uf", F.floor(F.col(MONTH) / 100))
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.select("uf", MONTH, "valor_novo", F.sum("valor_novo").over(w).cast("decimal(38,2)").alias("acumulado_ano"))


def gender_pivot_by_state(fact: DataFrame) -> DataFrame:
    """Per state and month: beneficiaries and totals in female and male columns."""
    return fact.groupBy("uf", MONTH).agg(
        F.coalesce(_gender_sum("total_beneficiarios", "Feminino"), F.lit(0)).cast("long").alias("benef_feminino"),
        F.coalesce(_gender_sum("total_beneficiarios", "Masculino"), F.lit(0)).cast("long").alias("benef_masculino"),
        _gender_sum("valor_total_pago", "Feminino").cast(TOTAL_TYPE).alias("valor_feminino"),
        _gender_sum("valor_total_pago", "Masculino").cast(TOTAL_TYPE).alias("valor_masculino"),
    )


def state_gender_cube(fact: DataFrame) -> DataFrame:
    """Beneficiaries and totals over every subset of (state, gender, year), with subtotal flags."""
    with_year = fact.withColumn("ano", F.floor(F.col(MONTH) / 100).cast("int"))
    return with_year.cube("uf", "Genero", "ano").agg(
        F.grouping("uf").cast("boolean").alias("uf_total"),
        F.grouping("Genero").cast("boolean").alias("genero_total"),
        F.grouping("ano").cast("boolean").alias("ano_total"),
        F.sum("total_beneficiarios").cast("long").alias("beneficiarios"),
        _money_sum("valor_total_pago").alias("valor"),
    ).select("uf", "Genero", "ano", "uf_total", "genero_total", "ano_total", "beneficiarios", "valor")


def reversals_by_municipality(lines: DataFrame) -> DataFrame:
    """Negative payment lines per municipality and month: lines, distinct payees and amount."""
    neg = lines.where(F.col("valor_parcela") < 0)
    return neg.groupBy(CODE, MONTH).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("nis_favorecido").alias("pessoas"),
        total_cents(F.sum(exact_amount("valor_parcela"))).alias("valor"),
    )


def amount_histogram(lines: DataFrame, band: int = 100) -> DataFrame:
    """Lines and amounts per month in fixed bands of `band` reais (floor, so -50 falls in -100)."""
    v = F.col("valor_parcela")
    return (
        lines.where(v.isNotNull())
        .withColumn("faixa", (F.floor(v / band) * band).cast("long"))
        .groupBy(MONTH, "faixa")
        .agg(F.count(F.lit(1)).alias("linhas"), total_cents(F.sum(exact_amount("valor_parcela"))).alias("valor"))
    )


def municipality_coverage(fact: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per state (from the dimension) and valid month: municipalities paid, municipalities known, share.

    Only codes the dimension knows count, each under the dimension's state. Every
    state is listed for every month that any municipality was paid in, so a state
    missing from a delivery shows as 0.
    """
    dim = broadcast_if_small(municipalities.select(CODE, "uf"))
    paid = (
        fact.where(F.col(CODE).isNotNull() & valid_month(MONTH))
        .select(CODE, MONTH)
        .distinct()
        .join(dim, CODE, "inner")
        .groupBy("uf", MONTH)
        .agg(F.count(F.lit(1)).alias("municipios_pagos"))
    )
    known = dim.groupBy("uf").agg(F.count(F.lit(1)).alias("municipios_uf"))
    months = paid.agg(F.collect_set(MONTH).alias("months"))
    listed = known.join(F.broadcast(months)).select("uf", "municipios_uf", F.explode("months").alias(MONTH))
    out = listed.join(paid, ["uf", MONTH], "left").withColumn(
        "municipios_pagos", F.coalesce("municipios_pagos", F.lit(0).cast("long")))
    return out.select(
        "uf", MONTH, "municipios_pagos", "municipios_uf",
        (F.col("municipios_pagos") / F.col("municipios_uf")).alias("cobertura"),
    )


def uplift_effect_by_municipality(fact: DataFrame) -> DataFrame:
    """Per municipality: months under the uplift, totals before and after it, and the amount it added.

    Only fact rows with a known code and a valid month at or after the uplift
    start count.
    """
    from monthfact.schema import UPLIFT_SINCE

    uplifted = fact.where(F.col(CODE).isNotNull() & (F.col(MONTH) >= UPLIFT_SINCE) & valid_month(MONTH))
    g = uplifted.groupBy(CODE).agg(
        F.countDistinct(MONTH).alias("meses"),
        _money_sum("valor_total_pago").alias("valor"),
        _money_sum("valor_total_pago_novo").alias("valor_novo"),
    )
    return g.withColumn("acrescimo", F.col("valor_novo") - F.col("valor"))
