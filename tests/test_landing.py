"""Landing-area jobs agree with DuckDB, and a real folder lists like the landing table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from monthfact.plans import landing
from monthfact.sources import landing as L
from oracle import assert_same_rows

CASES = [
    (landing.fact_files, landing.FACT_FILES_SQL),
    (landing.chosen_files, landing.CHOSEN_FILES_SQL),
    (landing.chosen_files_per_month, landing.CHOSEN_FILES_PER_MONTH_SQL),
    (landing.file_months, landing.FILE_MONTHS_SQL),
    (landing.newest_raw_file, landing.NEWEST_RAW_FILE_SQL),
    (landing.inventory, landing.INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_landing_job_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), sql, base)


TREE = [
    "raw/202606_payments.parquet",
    "raw/202607_payments.parquet",
    "raw/202608_payments.parquet",
    "new/202607_fact_REDZ.parquet",
    "Dimensoes/cities.parquet",
    "raw/dim_uf.parquet",
    "raw/populacao.parquet",
    "raw/unificado.parquet",
    "t/.checkpoint/0.parquet",
    "raw/notes.csv",
    "raw/upper.PARQUET",
]


@pytest.fixture()
def tree(scratch):
    import tempfile

    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for rel in TREE:
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(b"x")
    return root


def test_real_folder_listing_and_choice(spark, tree):
    manifest = L.list_landing(spark, tree)
    listed = sorted(r.path for r in manifest.collect())
    # Spark's listing skips hidden names (leading '.' or '_'), like the checkpoint folder.
    assert "raw/202606_payments.parquet" in listed
    found = sorted(r.path for r in L.discover_files(manifest).collect())
    assert found == sorted(
        [
            "raw/202606_payments.parquet",
            "raw/202607_payments.parquet",
            "raw/202608_payments.parquet",
            "new/202607_fact_REDZ.parquet",
            "raw/upper.PARQUET",
        ]
    )
    chosen = [r.path for r in L.prefer_reduced(L.discover_files(manifest)).collect()]
    assert chosen == ["new/202607_fact_REDZ.parquet"]
    per_month = sorted(r.path for r in L.prefer_reduced_per_month(L.discover_files(manifest)).collect())
    assert per_month == sorted(
        ["raw/202606_payments.parquet", "raw/202608_payments.parquet", "new/202607_fact_REDZ.parquet"]
    )
    newest = L.latest_file(manifest, folder="raw/", name_part="_payments").first()
    assert newest.path == "raw/202608_payments.parquet" and newest.file_month == 202608


def test_latest_file_fails_without_candidates(spark, tree):
    manifest = L.list_landing(spark, tree)
    with pytest.raises(FileNotFoundError):
        L.latest_file(manifest, folder="nothing/")


def test_ingested_landing_picks_lines_of_chosen_files(spark):
    listing = spark.createDataFrame(
        [("a/202601_x.parquet",), ("a/202602_x.parquet",), ("b/dim_x.parquet",)], "path string"
    )
    lines = spark.createDataFrame(
        [(1, "a/202601_x.parquet"), (2, "a/202602_x.parquet"), (3, "b/dim_x.parquet"), (4, "c/other.parquet")],
        "v int, arquivo_origem string",
    )
    area = L.IngestedLanding(listing, [lines])
    (picked,) = area.lines(L.discover_files(area.manifest()))
    assert sorted(r.v for r in picked.collect()) == [1, 2]


def test_files_with_different_headers_are_read_by_their_own(spark, tmp_path):
    from monthfact.plans.loads import landing_facts

    current = spark.createDataFrame([(202607, "SP", "0643", "X", "1", "ANA A", 10.0)],
                                    "mes_competencia int, uf string, cod_municipio_siafi string, nome_municipio string, "
                                    "nis_favorecido string, nome_favorecido string, valor_parcela double")
    headers = ["MÊS REFERÊNCIA", "UF", "Código Município SIAFI", "Nome Município", "NIS Favorecido", "Nome-Favorecido",
               "Valor Parcela"]
    for i, lines in enumerate([current, current.toDF(*headers)]):
        lines.write.parquet(f"{tmp_path}/Files/{i}")
    (row,) = landing_facts(L.FolderLanding(spark, str(tmp_path))).collect()
    assert (row["Cod_Municipio_Siafi"], row["total_beneficiarios"], float(row["valor_total_pago"])) == (643, 2, 20.0)
    current.withColumn("Valor-Parcela", F.lit(1.0)).write.parquet(f"{tmp_path}/Files/collision")
    with pytest.raises(ValueError, match="valor_parcela"):
        landing_facts(L.FolderLanding(spark, str(tmp_path)))
