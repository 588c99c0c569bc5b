"""Family payments, the streamed register, published load changes and repaired totals on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthfact.operators import table
from monthfact.operators.release import open_data_totals
from monthfact.plans import loads
from monthfact.plans.families import load_family_payments
from monthfact.schema import FACT_SCHEMA, PAYMENT_SCHEMA

FAMILY_LINE = ("id_familia bigint, mes_competencia int, data_pagamento date, nis_responsavel string, uf string, "
               "cod_municipio_siafi string, beneficios array<struct<tipo:string,valor:decimal(18,2)>>, "
               "valor_pago decimal(18,2)")
D = Decimal


def _line(family, month, day, parts, paid, nis="1", uf="SP", code=" 10 "):
    date = dt.date(2026, 1, day) if day else None
    return family, month, date, nis, uf, code, parts, None if paid is None else D(paid)


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="families-", dir=scratch)


def test_family_load_replaces_its_months_only(spark, folder):
    path = f"{folder}/facts"
    first = [_line(1, 202606, 1, [("a", D("10.00")), ("A", D("5.00"))], "15.00"), _line(2, 202607, 1, [("a", D("10.01"))], "10.01")]
    load_family_payments(spark, spark.createDataFrame(first, FAMILY_LINE), path)
    again = [_line(2, 202607, 2, [("a", D("20.00"))], "20.00"), _line(3, 202606, 2, [("a", D("1.00"))], "2.00")]
    result = load_family_payments(spark, spark.createDataFrame(again, FAMILY_LINE), path)
    rows = {r.mes_competencia: (r.tipo, r.familias, r.componentes, r.valor_total_pago, r.valor_total_pago_novo)
            for r in table.read_fact_table(spark, path).collect()}
    assert rows == {202606: ("A", 1, 2, D("15.00"), D("15.00")), 202607: ("A", 1, 1, D("20.00"), D("23.01"))}
    assert result.months == [202607]
    assert [tuple(r) for r in result.control_totals.collect()] == [(202607, 1, 1, D("20.00"))]
    assert [r.motivos for r in spark.read.parquet(result.quarantine).collect()] == [["componentes"]]


def _fact(month, code, total, gender="Feminino", adjusted=None, date=None):
    return date, gender, month, "X", code, 1, "SP", D(total), None if adjusted is None else D(adjusted)


def test_changes_of_a_load_are_published_once(spark, folder):
    path = f"{folder}/facts"
    old = [_fact(202601, 1, "1.00"), _fact(202601, 2, "2.00"), _fact(202601, 3, "3.00"), _fact(202602, 1, "1.00")]
    new = [_fact(202601, 1, "1.00"), _fact(202601, 2, "2.50"), _fact(202601, None, "4.00")]
    assert loads.publish_last_changes(spark, path, f"{folder}/changes") is None
    table.replace_months(spark, spark.createDataFrame(old, FACT_SCHEMA), path)
    for expected in ({2: ("alterada", D("2.00"), D("2.50")), 3: ("removida", D("3.00"), None), None: ("nova", None, D("4.00"))}, {}):
        table.replace_months(spark, spark.createDataFrame(new, FACT_SCHEMA), path)
        changes = spark.read.parquet(loads.publish_last_changes(spark, path, f"{folder}/changes"))
        assert {r.Cod_Municipio_Siafi: (r.mudanca, r.valor_antes, r.valor_depois) for r in changes.collect()} == expected
    assert {r.carga for r in spark.read.parquet(f"{folder}/changes").select("carga").distinct().collect()} == {2}


def test_repair_rewrites_only_months_with_wrong_rows(spark, folder):
    path = f"{folder}/facts"
    right = _fact(202601, 1, "1.00", adjusted="1.00", date=dt.date(2026, 1, 1))
    rows = [right, right, _fact(202607, 1, "10.00", adjusted="10.00"), _fact(None, 1, "5.00"), _fact(202613, 1, "5.00")]
    table.create_table(spark.createDataFrame(rows, FACT_SCHEMA), path)
    untouched = sorted(os.listdir(f"{path}/mes_competencia=202601"))
    result = loads.repair_adjusted_totals(spark, path)
    assert result.months == [202607]
    assert result.control_totals.first()["soma_valor_pago"] == D("10.00")
    assert sorted(os.listdir(f"{path}/mes_competencia=202601")) == untouched
    fixed = table.read_fact_table(spark, path).where("mes_competencia = 202607").first()
    assert (fixed.Data, fixed.valor_total_pago_novo) == (dt.date(2026, 7, 1), D("11.50"))
    assert table.read_fact_table(spark, path).where(F.col("valor_total_pago_novo").isNull()).count() == 2
    assert loads.repair_adjusted_totals(spark, path).months == []


def test_small_groups_are_published_together_or_not_at_all(spark):
    def people(code, numbers):
        return [(202601, "??", "X", code, "ANA", n and str(n), 1.005) for n in numbers]

    # Municipality 1 has 3 people, 2 and 3 of another state have 2 each and share one; 9 is unknown.
    lines = people(1, [1, 2, 3]) + people(2, [10, 11]) + people(3, [11, 12]) + people(9, [20, 20, None])
    places = spark.createDataFrame([(1, "SP"), (2, "RJ"), (3, "RJ")], "Cod_Municipio_Siafi int, uf string")

    def published(least):
        rows = open_data_totals(spark.createDataFrame(lines, PAYMENT_SCHEMA), places, least).collect()
        return {(r.uf, r.Cod_Municipio_Siafi): (r.pessoas, r.valor) for r in rows}

    assert published(3) == {("SP", 1): (3, D("3.02")), ("RJ", None): (3, D("4.02"))}
    assert published(4) == {(None, None): (7, D("10.05"))}
    assert published(8) == {}
