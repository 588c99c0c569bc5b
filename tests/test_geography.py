"""Geography matching on small built rows: exact, case-sensitive keys; null never matches."""

from __future__ import annotations

from monthfact.operators.geography import align_geography, geography_orphans, match_geography, state_mismatch

# Made-up municipalities and facts for the test.
DIM = [(643, 3500001, "CIDADE A", "SP"), (7107, 3300002, "CIDADE B", "RJ")]
DIM_SCHEMA = "Cod_Municipio_Siafi int, cod_ibge int, nome_municipio string, uf string"


def test_align_geography_flags(spark):
    dim = spark.createDataFrame(DIM, DIM_SCHEMA)
    fact = spark.createDataFrame(
        [(643, "SP"), (643, "sp"), (None, "SP"), (9999, "SP"), (7107, None)], "Cod_Municipio_Siafi int, uf string"
    )
    rows = [(r.Cod_Municipio_Siafi, r.uf, r.cod_ibge, r.nome_ibge, r.casado) for r in align_geography(fact, dim).collect()]
    assert sorted(rows, key=str) == sorted(
        [(643, "SP", 3500001, "CIDADE A", True), (643, "sp", None, None, False), (None, "SP", None, None, False),
         (9999, "SP", None, None, False), (7107, None, None, None, False)],
        key=str,
    )


def test_orphans_and_state_mismatch(spark):
    dim = spark.createDataFrame(DIM, DIM_SCHEMA)
    lines = spark.createDataFrame(
        [(643, "SP", 202601, 1.005), (643, "sp", 202602, 1.0), (9950, "SP", 202603, 2.0), (9950, "SP", 202601, None),
         (None, "SP", 202601, 5.0), (7107, None, 202601, 1.0)],
        "Cod_Municipio_Siafi int, uf string, mes_competencia int, valor_parcela double",
    )
    orphans = [tuple(r) for r in geography_orphans(lines, dim).collect()]
    assert [(c, n, str(v), a, b) for c, n, v, a, b in orphans] == [(9950, 2, "2.00", 202601, 202603)]
    mism = sorted((tuple(r) for r in state_mismatch(lines, dim).collect()), key=str)
    assert mism == sorted([(643, "sp", "SP", 1), (7107, None, "RJ", 1)], key=str)


def test_match_geography_counts_fact_rows(spark):
    geo = spark.createDataFrame([(643, "SP", 1, "A")], "Cod_Municipio_Siafi int, uf string, geo_id int, geo_name string")
    fact = spark.createDataFrame([(643, "SP"), (643, "SP"), (644, "SP")], "Cod_Municipio_Siafi int, uf string")
    got = sorted(tuple(r) for r in match_geography(fact, geo).collect())
    assert got == [(643, "SP", True, "A", 2), (644, "SP", False, None, 1)]
