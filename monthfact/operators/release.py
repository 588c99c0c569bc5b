"""What leaves the fact table for others: changes made by a load, and totals that reveal no small group of people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.functions import exact_amount, infer_gender, total_cents, valid_month
from monthfact.operators.joins import broadcast_if_small
from monthfact.operators.table import stage_rows
from monthfact.schema import CODE, MONTH, TOTAL_TYPE

# Rows of one key are the same fact for downstream reports, however the municipality's name is spelled.
CHANGE_KEYS = [MONTH, CODE, "uf", "Genero"]
FIGURES = {"beneficiarios": "total_beneficiarios", "valor": "valor_total_pago", "valor_novo": "valor_total_pago_novo"}

LEAST_PEOPLE = 10


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The facts that were added, removed or revised between two states of a table, with their figures on both sides.

    Both sides are added up in one aggregation. Null keys are values of their own; figures without a value stay null.
    """
    columns = [*CHANGE_KEYS, *FIGURES.values()]
    rows = before.select(*columns, F.lit("antes").alias("_side")).union(
        after.select(*columns, F.lit("depois").alias("_side")))
    figures = []
    for side in ("antes", "depois"):
        here = F.col("_side") == side
        figures.append(F.count_if(here).alias(f"linhas_{side}"))
        for name, column in FIGURES.items():
            kind = "long" if name == "beneficiarios" else TOTAL_TYPE
            figures.append(F.sum(F.when(here, F.col(column))).cast(kind).alias(f"{name}_{side}"))
    names = ["linhas", *FIGURES]
    same = reduce(lambda a, b: a & b, [F.col(f"{n}_antes").eqNullSafe(F.col(f"{n}_depois")) for n in names])
    kind = (F.when(F.col("linhas_antes") == 0, "nova").when(F.col("linhas_depois") == 0, "removida")
            .otherwise("alterada").alias("mudanca"))
    return rows.groupBy(*CHANGE_KEYS).agg(*figures).where(~same).select(
        *CHANGE_KEYS, kind, *[f"{n}_{side}" for n in names for side in ("antes", "depois")])


def open_data_totals(lines: DataFrame, municipalities: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """Monthly totals per municipality and gender in which every row covers at least `least` different people.

    Municipalities with fewer people are published together per state, and what is still too small, or has no known
    municipality, together for the country. Each line counts in one row at most; a remainder that is too small is left
    out. Lines are first reduced to one row per person and municipality, which is staged and read by all three steps.
    """
    known = broadcast_if_small(municipalities.select(CODE, F.col("uf").alias("_uf")))
    people = (
        lines.where(valid_month(MONTH)).join(known, CODE, "left")
        .groupBy(MONTH, infer_gender("nome_favorecido").alias("Genero"), F.col("_uf").alias("uf"),
                 F.when(F.col("_uf").isNotNull(), F.col(CODE)).alias(CODE), "nis_favorecido")
        .agg(F.sum(exact_amount("valor_parcela")).alias("_sum"))
    )
    rest = lines.sparkSession.read.parquet(stage_rows(people, "people"))
    published = []
    for place in (["uf", CODE], ["uf"], []):
        keys = [MONTH, "Genero", *place]
        large = (
            rest.dropna(subset=keys)
            .groupBy(*keys, "nis_favorecido").agg(F.sum("_sum").alias("_sum"))
            .groupBy(*keys).agg(F.count("nis_favorecido").alias("pessoas"), total_cents(F.sum("_sum")).alias("valor"))
            .where(F.col("pessoas") >= least)
        )
        published.append(large)
        rest = rest.join(large.select(*keys), keys, "left_anti")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published)
    return rows.select(MONTH, "uf", CODE, "Genero", "pessoas", "valor")
