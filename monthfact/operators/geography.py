"""Lining fact rows and raw lines up with the municipality dimension.

The dimension has one row per municipality (a few thousand), so it is
broadcast after its size is checked; the fact or raw side is never shuffled
for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.functions import adjust_amount, cents, exact_amount, infer_gender, month_start, plain_name, total_cents
from monthfact.operators.joins import broadcast_if_small
from monthfact.schema import CODE, MONTH


def align_geography(fact: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Fact rows with the dimension's IBGE code and name attached where code and state both match.

    `casado` tells whether the row matched; a null key never matches.
    """
    dim = broadcast_if_small(
        municipalities.select(
            F.col(CODE).alias("_code"),
            F.col("uf").alias("_uf"),
            "cod_ibge",
            F.col("nome_municipio").alias("nome_ibge"),
            F.lit(True).alias("_hit"),
        )
    )
    joined = fact.join(dim, (fact[CODE] == dim["_code"]) & (fact["uf"] == dim["_uf"]), "left")
    return joined.select(
        *[fact[c] for c in fact.columns],
        "cod_ibge",
        "nome_ibge",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("casado"),
    )


def geography_orphans(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Municipality codes of raw lines that the dimension does not know, with their volume."""
    dim = broadcast_if_small(municipalities.select(CODE))
    coded = lines.where(F.col(CODE).isNotNull())
    orphans = coded.join(dim, CODE, "left_anti")
    return orphans.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("linhas"),
        total_cents(F.sum(exact_amount("valor_parcela"))).alias("valor"),
        F.min(MONTH).alias("primeiro_mes"),
        F.max(MONTH).alias("ultimo_mes"),
    )


def state_mismatch(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per code and state as given: lines whose state differs from the dimension's state for the code."""
    dim = broadcast_if_small(municipalities.select(CODE, F.col("uf").alias("uf_dimensao")))
    joined = lines.where(F.col(CODE).isNotNull()).join(dim, CODE, "inner")
    differs = joined.where(~F.col("uf").eqNullSafe(F.col("uf_dimensao")))
    return differs.groupBy(CODE, "uf", "uf_dimensao").agg(F.count(F.lit(1)).alias("linhas"))


def repaired_rollup(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Facts per month, municipality and gender, with keys repaired against the dimension.

    A line's municipality is the one with its code, else the only one with its name and state (compared without
    case, accents and surrounding spaces). Lines without either share one row per month and gender.
    `linhas_reparadas` counts the lines placed by name. Lines are added up by their keys as given first, so only these
    sums are matched and one municipality may hold any part of the lines.
    """
    given = lines.groupBy(MONTH, infer_gender("nome_favorecido").alias("Genero"), CODE, "nome_municipio", "uf").agg(
        F.count(F.lit(1)).alias("_lines"), F.count("nis_favorecido").alias("_payees"),
        F.sum(exact_amount("valor_parcela")).alias("_sum"))
    place = F.struct(F.col(CODE).alias(CODE), F.col("nome_municipio").alias("nome_municipio"), F.col("uf").alias("uf"))
    by_code = broadcast_if_small(municipalities.select(F.col(CODE).alias("_code"), place.alias("_coded")))
    by_name = broadcast_if_small(
        municipalities.groupBy(plain_name("nome_municipio").alias("_name"), plain_name("uf").alias("_state"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first(place).alias("_named")).where("_n = 1").drop("_n"))
    matched = (
        given.join(by_code, F.col(CODE) == F.col("_code"), "left")
        .join(by_name, F.col("_coded").isNull() & (plain_name("nome_municipio") == F.col("_name"))
              & (plain_name("uf") == F.col("_state")), "left")
        .select(MONTH, "Genero", F.coalesce("_coded", "_named").alias("_place"), "_lines", "_payees", "_sum",
                F.when(F.col("_named").isNotNull(), F.col("_lines")).otherwise(0).alias("_repaired"))
    )
    total = cents("_sum")
    return (
        matched.groupBy(MONTH, "Genero", "_place")
        .agg(F.sum("_payees").alias("total_beneficiarios"), F.sum("_sum").alias("_sum"),
             F.sum("_repaired").alias("linhas_reparadas"))
        .select(month_start(MONTH).alias("Data"), "Genero", MONTH, F.col("_place.nome_municipio"), F.col(f"_place.{CODE}"),
                "total_beneficiarios", F.col("_place.uf"), total.alias("valor_total_pago"),
                adjust_amount(total, MONTH).alias("valor_total_pago_novo"), "linhas_reparadas")
    )


def nation_geography(nation: DataFrame, region: DataFrame, leave_out=(24,)) -> DataFrame:
    """A geography dimension from nation and region tables: code = nation key x 37 + 1, state = region name."""
    dim = nation.join(broadcast_if_small(region), nation["n_regionkey"] == region["r_regionkey"])
    return dim.where(~F.col("n_nationkey").isin(list(leave_out))).select(
        (F.col("n_nationkey") * 37 + 1).cast("int").alias(CODE),
        F.col("r_name").alias("uf"),
        F.col("n_nationkey").cast("int").alias("geo_id"),
        F.col("n_name").alias("geo_name"),
    )


def match_geography(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """One row per distinct (code, state) of the fact: whether the dimension has it, its name, fact rows."""
    pairs = fact.groupBy(CODE, "uf").agg(F.count(F.lit(1)).alias("linhas"))
    dim = broadcast_if_small(
        geography.select(F.col(CODE).alias("_code"), F.col("uf").alias("_uf"), "geo_name", F.lit(True).alias("_hit"))
    )
    joined = pairs.join(dim, (pairs[CODE] == dim["_code"]) & (pairs["uf"] == dim["_uf"]), "left")
    return joined.select(
        CODE, "uf", F.coalesce(F.col("_hit"), F.lit(False)).alias("casado"), "geo_name", "linhas"
    )
