"""Estimates and samples against exact computations; trends and identity links against DuckDB."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from monthfact.operators import estimates as E
from monthfact.operators import identity as I


def test_stratified_sample_sizes_and_seed(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/payments.parquet")
    sample = E.stratified_sample(raw, ["uf", "mes_competencia"], 0.01, seed=3)
    sizes = {
        (r.uf, r.mes_competencia): r.n
        for r in raw.groupBy("uf", "mes_competencia").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    drawn = {
        (r.uf, r.mes_competencia): r.n
        for r in sample.groupBy("uf", "mes_competencia").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert drawn == {k: max(1, math.ceil(n / 100)) for k, n in sizes.items()}
    assert sample.columns == raw.columns
    # every drawn row is a real line: the sample minus the table (with multiplicity) is empty
    assert sample.exceptAll(raw).count() == 0
    again = E.stratified_sample(raw, ["uf", "mes_competencia"], 0.01, seed=3)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)
    other = E.stratified_sample(raw, ["uf", "mes_competencia"], 0.01, seed=4)
    assert sorted(map(tuple, other.collect()), key=str) != sorted(map(tuple, sample.collect()), key=str)


def test_identity_components_on_built_rows(spark):
    # Made-up ids, masked tax ids and names for the test: 1-2 share a key, 2-3 share another,
    # 4 is alone, 5-6 share a key only after trimming and upper-casing.
    rows = [
        ("01", "***.1", "ANA"), ("02", "***.1", "ANA"), ("02", "***.2", "BIA"), ("03", "***.2", " bia "),
        ("04", "***.3", "CAIO"), ("05", "***.4", "dora "), ("06", "***.4", "DORA"), ("07", None, "ANA"),
        ("08", "***.1", ""), (None, "***.1", "ANA"),
    ]
    df = spark.createDataFrame(rows, "nis_favorecido string, cpf_favorecido string, nome_favorecido string")
    got = {r.nis_favorecido: (r.grupo, r.tamanho) for r in I.identity_clusters(df).collect()}
    assert got == {
        "01": ("01", 3), "02": ("01", 3), "03": ("01", 3), "05": ("05", 2), "06": ("05", 2),
    }


def test_identity_chain_is_one_cluster(spark):
    # Made-up ids for the test: each shares a masked tax id and name with the next one.
    df = spark.range(1000).selectExpr(
        "explode(array(id, id + 1)) AS n", "concat('***.', id) AS cpf_favorecido", "'ANA' AS nome_favorecido",
    ).selectExpr("lpad(n, 5, '0') AS nis_favorecido", "cpf_favorecido", "nome_favorecido")
    got = I.identity_clusters(df).collect()
    assert len(got) == 1001 and {(r.grupo, r.tamanho) for r in got} == {("00000", 1001)}
