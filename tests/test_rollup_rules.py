"""The rollup's business rules on small hand-built payment lines, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from monthfact.functions import add_months, adjust_amount, infer_gender, month_start, parse_code
from monthfact.operators.rollup import control_totals

RAW_SCHEMA = (
    "mes_competencia int, uf string, nome_municipio string, cod_municipio_siafi string, "
    "nome_favorecido string, nis_favorecido string, valor_parcela double"
)

# Made-up payment lines covering the rules: cutoff month, padded and unpadded codes,
# repeated ids, null ids, names, keys and amounts, and sub-cent amounts.
EDGE_LINES = [
    (202606, "SP", "CIDADE A", "0643", "MARIA DA SILVA", "001", 600.00),
    (202606, "SP", "CIDADE A", "643", "  ana souza", "002", 650.50),
    (202606, "SP", "CIDADE A", "0643", "MARIA DA SILVA", "001", 50.00),
    (202606, "SP", "CIDADE A", "0643", "JOSE SILVA", None, 600.00),
    (202607, "SP", "CIDADE A", "0643", "LUCA", "003", 600.00),
    (202607, "SP", "CIDADE A", "0643", None, "004", 100.01),
    (202607, "SP", "CIDADE A", "0643", "TAINÃ LIMA", "005", 200.00),
    (202607, "RJ", "CIDADE B", None, "BEATRIZ ROCHA", "006", None),
    (202608, "RJ", "CIDADE B", "7107", "", "007", 0.004),
    (202608, "RJ", "CIDADE B", "7107", "PAULO", "008", 0.004),
]

EXPECTED_FACT = {
    (dt.date(2026, 6, 1), "Feminino", 202606, "CIDADE A", 643, 3, "SP", Decimal("1300.50"), Decimal("1300.50")),
    (dt.date(2026, 6, 1), "Masculino", 202606, "CIDADE A", 643, 0, "SP", Decimal("600.00"), Decimal("600.00")),
    (dt.date(2026, 7, 1), "Feminino", 202607, "CIDADE A", 643, 1, "SP", Decimal("600.00"), Decimal("690.24")),
    (dt.date(2026, 7, 1), "Masculino", 202607, "CIDADE A", 643, 2, "SP", Decimal("300.01"), Decimal("345.13")),
    (dt.date(2026, 7, 1), "Masculino", 202607, "CIDADE B", None, 1, "RJ", None, None),
    (dt.date(2026, 8, 1), "Masculino", 202608, "CIDADE B", 7107, 2, "RJ", Decimal("0.01"), Decimal("0.01")),
}


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_LINES, RAW_SCHEMA)


def test_gender_rule(spark):
    # Made-up names: padded, tab inside the first word, decomposed accent, non-breaking space.
    names = [
        ("MARIA", "Feminino"), ("  ana souza", "Feminino"), ("luca", "Feminino"), ("TAIN\u00c3", "Masculino"),
        ("", "Masculino"), (None, "Masculino"), ("ANA\tSOUZA", "Feminino"), ("MARIA\tDOS SANTOS", "Masculino"),
        ("JOSE A", "Masculino"), ("TAIN\u00c3 LIMA", "Masculino"), ("TAINA\u0303 LIMA", "Masculino"),
        ("ANA\u00a0SOUZA", "Feminino"), ("MARIA\u00a0DOS SANTOS", "Masculino"), ("ana ", "Feminino"),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "n string")
    got = [r[0] for r in df.select(infer_gender("n")).collect()]
    assert got == [g for _, g in names]


def test_month_helpers(spark):
    df = spark.createDataFrame([(202601,), (202612,), (202613,), (20261,), (None,), (100001,)], "m int")
    rows = df.select(month_start("m"), add_months("m", -1), add_months("m", 1)).collect()
    assert rows[0] == (dt.date(2026, 1, 1), 202512, 202602)
    assert rows[1][0] == dt.date(2026, 12, 1) and rows[1][2] == 202701
    assert rows[2][0] is None and rows[3][0] is None and rows[4][0] is None
    assert rows[5][0] == dt.date(1000, 1, 1)


def test_code_parsing(spark):
    df = spark.createDataFrame([("0643",), (" 643",), ("NAO INFORMADO",), (None,), ("643.0",)], "c string")
    assert [r[0] for r in df.select(parse_code("c")).collect()] == [643, 643, None, None, None]


def test_uplift_is_exact_and_dated(spark):
    df = spark.createDataFrame(
        [(Decimal("600.00"), 202607), (Decimal("600.00"), 202606), (Decimal("300.01"), 202612), (None, 202612)],
        "v decimal(18,2), m int",
    )
    got = [r[0] for r in df.select(adjust_amount("v", "m")).collect()]
    assert got == [Decimal("690.24"), Decimal("600.00"), Decimal("345.13"), None]
