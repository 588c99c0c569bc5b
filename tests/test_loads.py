"""The monthly load, slice preparer and streaming load over a small landing folder built by the test."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthfact.operators import table
from monthfact.plans import loads
from monthfact.sources.landing import FolderLanding, IngestedLanding, list_landing
from test_rollup_rules import EDGE_LINES

CURRENT = ["mes_competencia", "uf", "nome_municipio", "cod_municipio_siafi", "nome_favorecido", "nis_favorecido",
           "valor_parcela"]


def _write(root, rel, columns, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = {c: [r[i] for r in rows] for i, c in enumerate(columns)}
    pq.write_table(pa.table(data), path)
    return path


@pytest.fixture()
def landing_root(scratch):
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    _write(root, "Files/detalhado/202606_pagamentos.parquet", CURRENT, [r for r in EDGE_LINES if r[0] == 202606])
    _write(root, "Files/detalhado/202607_pagamentos.parquet", CURRENT, [r for r in EDGE_LINES if r[0] == 202607])
    # Made-up older-layout lines: accented upper-case headers, month and amount as text.
    legacy_cols = ["MÊS REFERÊNCIA", "UF", "NOME MUNICÍPIO", "CÓDIGO MUNICÍPIO SIAFI", "NOME FAVORECIDO",
                   "NIS FAVORECIDO", "VALOR PARCELA"]
    _write(root, "Files/historico/202405_PAGAMENTOS.parquet", legacy_cols,
           [("202405", "SP", "CIDADE A", "0643", "ANA", "9", "100.5"), ("202405", "SP", "CIDADE A", "643", "JOAO", "8", "1")])
    _write(root, "Files/Dimensoes/municipios.parquet", ["x"], [(1,)])
    return root


def _table_rows(spark, path):
    return {tuple(r) for r in table.read_fact_table(spark, path).select(
        "Data", "Genero", "mes_competencia", "nome_municipio", "Cod_Municipio_Siafi", "total_beneficiarios", "uf",
        "valor_total_pago", "valor_total_pago_novo").collect()}


def _lines_with_origin(spark, root):
    df = spark.read.parquet(os.path.join(root, "Files", "detalhado"))
    prefix = root.rstrip("/") + "/"
    return df.withColumn(
        "arquivo_origem",
        F.col("_metadata.file_path").substr(F.instr(F.col("_metadata.file_path"), prefix) + len(prefix), F.lit(10**6)),
    )


def test_invalid_month_fails_before_the_table_changes(spark, landing_root, scratch):
    target = os.path.join(tempfile.mkdtemp(prefix="t-", dir=scratch), "fact")
    landing = FolderLanding(spark, landing_root)
    loads.load_increment(spark, landing, target)
    before = _table_rows(spark, target)
    _write(landing_root, "Files/detalhado/202608_pagamentos.parquet", CURRENT,
           [(202613, "SP", "C", "1", "ANA", "1", 1.0), (None, "SP", "C", "1", "ANA", "1", 1.0),
            (202608, "SP", "C", "1", "ANA", "1", 2.0)])
    with pytest.raises(table.InvalidMonthError):
        loads.load_increment(spark, landing, target)
    assert _table_rows(spark, target) == before
    result = loads.load_increment(spark, landing, target, per_month=True, quarantine=True)
    assert 202608 in result.months
    assert spark.read.parquet(result.quarantine).count() == 2
    assert {r[2] for r in _table_rows(spark, target)} == {202405, 202606, 202607, 202608}


def test_rerun_repairs_an_interrupted_load(spark, landing_root, scratch):
    target = os.path.join(tempfile.mkdtemp(prefix="t-", dir=scratch), "fact")
    landing = FolderLanding(spark, landing_root)
    loads.load_increment(spark, landing, target)
    clean = _table_rows(spark, target)
    # Simulate a stop part-way: one month replaced by wrong rows, another deleted, no end recorded.
    loads.write_journal(spark, target, "stopped", "started", {"run": "stopped", "months": [202606, 202607]})
    wrong = (
        table.read_fact_table(spark, target).where("mes_competencia = 202607").limit(1)
        .withColumn("mes_competencia", F.lit(202606))
    )
    table.replace_months(spark, wrong, target)
    table.delete_months(spark, target, [202607])
    assert loads.unfinished_loads(spark, target)[0]["months"] == [202606, 202607]
    result = loads.load_increment(spark, landing, target)
    assert result.unfinished_before and _table_rows(spark, target) == clean
    assert loads.unfinished_loads(spark, target) == []
    result = loads.load_increment(spark, landing, target)
    assert not result.unfinished_before and _table_rows(spark, target) == clean


def test_per_month_choice_sees_months_of_spark_written_slices(spark, landing_root, scratch):
    slice_dir = os.path.join(landing_root, "Files", "novos_meses")
    loads.prepare_month(spark, list_landing(spark, landing_root), _lines_with_origin(spark, landing_root), slice_dir)
    from monthfact.sources.landing import discover_files, prefer_reduced_per_month

    chosen = {r.path: r.file_month for r in prefer_reduced_per_month(discover_files(list_landing(spark, landing_root))).collect()}
    assert chosen["Files/detalhado/202606_pagamentos.parquet"] == 202606
    slice_files = [p for p in chosen if "novos_meses" in p]
    assert slice_files and all(chosen[p] == 202607 for p in slice_files)
    assert "Files/detalhado/202607_pagamentos.parquet" not in chosen


def test_rows_written_once_stay_when_written_again(spark, scratch):
    folder = os.path.join(tempfile.mkdtemp(prefix="once-", dir=scratch), "7")
    table.write_once(spark.range(3), folder)
    table.write_once(spark.range(5), folder)
    assert spark.read.parquet(folder).count() == 3


def test_empty_landing_is_an_error(spark, scratch):
    root = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    os.makedirs(os.path.join(root, "Files"))
    _write(root, "Files/Dimensoes/municipios.parquet", ["x"], [(1,)])
    with pytest.raises(FileNotFoundError):
        loads.load_increment(spark, FolderLanding(spark, root), os.path.join(root, "fato"))


def test_files_of_one_folder_keep_their_own_headers(spark, scratch):
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    long_header = ["codigo_municipio_siafi" if c == "cod_municipio_siafi" else c for c in CURRENT]
    line = ("SP", "CIDADE A", "0643", "ANA", "9", 10.0)
    _write(root, "Files/detalhado/202606_pagamentos.parquet", CURRENT, [(202606, *line)])
    _write(root, "Files/detalhado/202607_pagamentos.parquet", long_header, [(202607, *line)])
    landing = FolderLanding(spark, root)
    target = os.path.join(tempfile.mkdtemp(prefix="t-", dir=scratch), "fact")
    loads.load_increment(spark, landing, target)
    assert {(r[2], r[4]) for r in _table_rows(spark, target)} == {(202606, 643), (202607, 643)}
    listing = landing.manifest()
    for month, wanted in ((None, 202607), (202606, 202606)):
        done, path = loads.prepare_month(spark, listing, landing.lines(listing), os.path.join(os.path.dirname(target), "out"),
                                         month)
        (row,) = spark.read.parquet(path).collect()
        assert (done, row.mes_competencia, row.Cod_Municipio_Siafi) == (wanted, wanted, 643)


def test_a_month_with_a_bad_line_is_refused_alone(spark, scratch):
    # Made-up lines: the file of 202607 holds a line without a month, and the next file a late line of 202607.
    good = EDGE_LINES[0][1:]
    files = {"202606": [202606], "202607": [202607, None], "202608": [202608, 202607]}
    lines = spark.createDataFrame(
        [(month, *good, f"Files/{name}_x.parquet") for name, months in files.items() for month in months],
        "mes_competencia int, uf string, nome_municipio string, cod_municipio_siafi string, nome_favorecido string, "
        "nis_favorecido string, valor_parcela double, arquivo_origem string")
    listing = spark.createDataFrame([(f"Files/{name}_x.parquet",) for name in files], "path string")
    target = os.path.join(tempfile.mkdtemp(prefix="refused-", dir=scratch), "fact")
    result = loads.load_increment(spark, IngestedLanding(listing, [lines]), target, per_month=True)
    assert result.refused == [202607] and result.months == [202606, 202608]
    with pytest.raises(table.InvalidMonthError):
        loads.load_increment(spark, IngestedLanding(listing, [lines]), target)
