"""Path helpers: file names, folders and the month in a file's name."""

from __future__ import annotations

from monthfact.functions import file_month_of, file_name_of, folder_of, plain_name


def test_file_month_rules(spark):
    paths = [
        ("Files/detalhado/202501/202501_pagamentos_p000_00.parquet", 202501),
        ("Files/202501/pagamentos_sem_data.parquet", None),
        ("Files/x/20250112_lote.parquet", 202501),
        ("Files/Mes Referencia/2026-10 pagamentos 20261015.parquet", 202610),
        ("a.parquet", None),
        ("Files/novos_meses/202611_fato_mensal_redz.parquet", 202611),
        ("Files/202611_fato.parquet/part-00000-123456.parquet", 123456),
    ]
    df = spark.createDataFrame([(p,) for p, _ in paths], "p string")
    got = [r[0] for r in df.select(file_month_of("p")).collect()]
    assert got == [m for _, m in paths]


def test_names_and_folders(spark):
    df = spark.createDataFrame([("a/b/c.parquet",), ("c.parquet",), ("a/b.parquet/part-0.parquet",)], "p string")
    rows = df.select(file_name_of("p"), folder_of("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("c.parquet", "a/b"),
        ("c.parquet", ""),
        ("part-0.parquet", "a/b.parquet"),
    ]


def test_plain_names(spark):
    names = [" São João", "SA\u0303O JOA\u0303O ", "sao joao", "Ñandú-ç", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(plain_name("n")).collect()] == ["sao joao"] * 3 + ["nandu-c", None]
