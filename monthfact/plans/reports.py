"""Reporting jobs over the payments rollup and raw lines of a folder of tables.

Each SQL constant states the same result for DuckDB over views named after the
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthfact.operators import reports as R
from monthfact.operators.conform import project_payments
from monthfact.plans.facts import PAYMENTS_ROLLUP_SQL, TYPED_PAYMENTS_SQL, payments_rollup
from monthfact.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return project_payments(read_table(spark, base_dir, "payments"))


def state_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows, beneficiaries and totals before and after the uplift per state and month."""
    return R.totals_by_state_month(payments_rollup(spark, base_dir))


def region_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beneficiaries and totals per macro-region and month, regions from the state dimension."""
    return R.totals_by_region_month(payments_rollup(spark, base_dir), read_table(spark, base_dir, "states"))


def female_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of inferred-female beneficiaries per municipality and month."""
    return R.gender_share_by_municipality(payments_rollup(spark, base_dir))


def monthly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total paid per municipality and month against the previous calendar month."""
    return R.month_over_month_change(payments_rollup(spark, base_dir))


def uplift_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the dated uplift adds per month."""
    return R.uplift_impact_by_month(payments_rollup(spark, base_dir))


def top_paid_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten municipalities receiving the most money in each month."""
    return R.top_municipalities_by_amount(payments_rollup(spark, base_dir), 10)


def state_rank_of_municipalities(spark: SparkSession, base_dir: str, month: int = 202612) -> DataFrame:
    """Municipalities ranked by beneficiaries inside their state for one month."""
    return R.rank_municipalities_within_state(
        payments_rollup(spark, base_dir), read_table(spark, base_dir, "municipalities"), month
    )


def year_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running year-to-date adjusted total per state."""
    return R.year_to_date_totals(payments_rollup(spark, base_dir))


def gender_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beneficiaries and totals per state and month in female and male columns."""
    return R.gender_pivot_by_state(payments_rollup(spark, base_dir))


def state_gender_year_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beneficiaries and totals over every subset of state, gender and year."""
    return R.state_gender_cube(payments_rollup(spark, base_dir))


def reversals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative payment lines per municipality and month."""
    return R.reversals_by_municipality(_lines(spark, base_dir))


def amount_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and amounts per month in 100-real bands."""
    return R.amount_histogram(_lines(spark, base_dir), 100)


def state_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each state's municipalities that received payments, per month."""
    return R.municipality_coverage(payments_rollup(spark, base_dir), read_table(spark, base_dir, "municipalities"))


def uplift_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the dated uplift added per municipality over the uplifted months."""
    return R.uplift_effect_by_municipality(payments_rollup(spark, base_dir))


# DuckDB statements over views named after the tables.

# Totals per state and month of the payments rollup.
STATE_MONTH_TOTALS_SQL = f"""
SELECT uf, mes_competencia, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(total_beneficiarios) AS BIGINT) AS beneficiarios,
       CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS valor,
       CAST(sum(valor_total_pago_novo) AS DECIMAL(28,2)) AS valor_novo
FROM ({PAYMENTS_ROLLUP_SQL}) GROUP BY uf, mes_competencia
"""

# Totals per macro-region and month, regions through the upper-cased state.
REGION_MONTH_TOTALS_SQL = f"""
SELECT s.regiao, f.mes_competencia,
       CAST(sum(f.total_beneficiarios) AS BIGINT) AS beneficiarios,
       CAST(sum(f.valor_total_pago) AS DECIMAL(28,2)) AS valor,
       CAST(sum(f.valor_total_pago_novo) AS DECIMAL(28,2)) AS valor_novo
FROM ({PAYMENTS_ROLLUP_SQL}) f LEFT JOIN states s ON upper(f.uf) = s.uf
GROUP BY s.regiao, f.mes_competencia
"""

# Female share of beneficiaries per municipality and month.
FEMALE_SHARE_SQL = f"""
WITH g AS (
  SELECT Cod_Municipio_Siafi, mes_competencia,
         CAST(coalesce(sum(CASE WHEN Genero = 'Feminino' THEN total_beneficiarios END), 0) AS BIGINT) AS feminino,
         CAST(coalesce(sum(CASE WHEN Genero = 'Masculino' THEN total_beneficiarios END), 0) AS BIGINT) AS masculino
  FROM ({PAYMENTS_ROLLUP_SQL})
  WHERE Cod_Municipio_Siafi IS NOT NULL AND mes_competencia IS NOT NULL
  GROUP BY Cod_Municipio_Siafi, mes_competencia
)
SELECT *, CASE WHEN feminino + masculino <> 0
               THEN CAST(feminino AS DOUBLE) / CAST(feminino + masculino AS DOUBLE) END AS participacao_feminina
FROM g
"""

# Total paid per municipality and month against the previous calendar month.
MONTHLY_CHANGE_SQL = f"""
WITH c AS (
  SELECT Cod_Municipio_Siafi, mes_competencia,
         CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS valor
  FROM ({PAYMENTS_ROLLUP_SQL})
  WHERE Cod_Municipio_Siafi IS NOT NULL
    AND mes_competencia BETWEEN 100000 AND 999999 AND mes_competencia % 100 BETWEEN 1 AND 12
  GROUP BY Cod_Municipio_Siafi, mes_competencia
)
SELECT c.Cod_Municipio_Siafi, c.mes_competencia, c.valor, p.valor AS valor_anterior,
       c.valor - p.valor AS variacao
FROM c LEFT JOIN c p
  ON p.Cod_Municipio_Siafi = c.Cod_Municipio_Siafi
 AND p.mes_competencia = CASE WHEN c.mes_competencia % 100 = 1 THEN c.mes_competencia - 89
                              ELSE c.mes_competencia - 1 END
"""

# Totals before and after the uplift per month.
UPLIFT_IMPACT_SQL = f"""
SELECT mes_competencia, CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS valor,
       CAST(sum(valor_total_pago_novo) AS DECIMAL(28,2)) AS valor_novo,
       CAST(sum(valor_total_pago_novo) AS DECIMAL(28,2)) - CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS acrescimo
FROM ({PAYMENTS_ROLLUP_SQL}) GROUP BY mes_competencia
"""

# Ten municipalities with the largest total per month.
TOP_PAID_MUNICIPALITIES_SQL = f"""
WITH p AS (
  SELECT mes_competencia, Cod_Municipio_Siafi, CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS valor
  FROM ({PAYMENTS_ROLLUP_SQL})
  WHERE mes_competencia IS NOT NULL AND Cod_Municipio_Siafi IS NOT NULL
  GROUP BY mes_competencia, Cod_Municipio_Siafi
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY mes_competencia
                                    ORDER BY valor DESC, Cod_Municipio_Siafi) AS INTEGER) AS rank
  FROM p WHERE valor IS NOT NULL
)
SELECT mes_competencia, rank, Cod_Municipio_Siafi, valor FROM r WHERE rank <= 10
"""

# Municipalities ranked by beneficiaries inside their state, month 202612.
STATE_RANK_SQL = f"""
WITH p AS (
  SELECT Cod_Municipio_Siafi, CAST(sum(total_beneficiarios) AS BIGINT) AS beneficiarios
  FROM ({PAYMENTS_ROLLUP_SQL})
  WHERE mes_competencia = 202612 AND Cod_Municipio_Siafi IS NOT NULL
  GROUP BY Cod_Municipio_Siafi
)
SELECT m.uf, p.Cod_Municipio_Siafi, p.beneficiarios,
       CAST(rank() OVER (PARTITION BY m.uf ORDER BY p.beneficiarios DESC) AS INTEGER) AS posicao
FROM p JOIN municipalities m USING (Cod_Municipio_Siafi)
"""

# Running year-to-date adjusted total per state.
YEAR_TO_DATE_SQL = f"""
WITH p AS (
  SELECT uf, mes_competencia,
         coalesce(CAST(sum(valor_total_pago_novo) AS DECIMAL(28,2)), 0) AS valor_novo
  FROM ({PAYMENTS_ROLLUP_SQL})
  WHERE uf IS NOT NULL
    AND mes_competencia BETWEEN 100000 AND 999999 AND mes_competencia % 100 BETWEEN 1 AND 12
  GROUP BY uf, mes_competencia
)
SELECT uf, mes_competencia, CAST(valor_novo AS DECIMAL(28,2)) AS valor_novo,
       CAST(sum(valor_novo) OVER (PARTITION BY uf, mes_competencia // 100 ORDER BY mes_competencia
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS acumulado_ano
FROM p
"""

# Beneficiaries and totals per state and month in female and male columns.
GENDER_PIVOT_SQL = f"""
SELECT uf, mes_competencia,
       CAST(coalesce(sum(CASE WHEN Genero = 'Feminino' THEN total_beneficiarios END), 0) AS BIGINT) AS benef_feminino,
       CAST(coalesce(sum(CASE WHEN Genero = 'Masculino' THEN total_beneficiarios END), 0) AS BIGINT) AS benef_masculino,
       CAST(sum(CASE WHEN Genero = 'Feminino' THEN valor_total_pago END) AS DECIMAL(28,2)) AS valor_feminino,
       CAST(sum(CASE WHEN Genero = 'Masculino' THEN valor_total_pago END) AS DECIMAL(28,2)) AS valor_masculino
FROM ({PAYMENTS_ROLLUP_SQL}) GROUP BY uf, mes_competencia
"""

# Beneficiaries and totals over every subset of state, gender and year.
STATE_GENDER_CUBE_SQL = f"""
SELECT uf, Genero, ano,
       grouping(uf) = 1 AS uf_total, grouping(Genero) = 1 AS genero_total, grouping(ano) = 1 AS ano_total,
       CAST(sum(total_beneficiarios) AS BIGINT) AS beneficiarios,
       CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS valor
FROM (SELECT *, CAST(mes_competencia // 100 AS INTEGER) AS ano FROM ({PAYMENTS_ROLLUP_SQL}))
GROUP BY CUBE (uf, Genero, ano)
"""

# Negative payment lines per municipality and month.
REVERSALS_SQL = f"""
SELECT Cod_Municipio_Siafi, mes_competencia, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(DISTINCT nis_favorecido) AS BIGINT) AS pessoas,
       CAST(round(sum(CAST(valor_parcela AS DECIMAL(18,6))), 2) AS DECIMAL(28,2)) AS valor
FROM ({TYPED_PAYMENTS_SQL}) WHERE valor_parcela < 0
GROUP BY Cod_Municipio_Siafi, mes_competencia
"""

# Lines and amounts per month in 100-real bands.
AMOUNT_BANDS_SQL = f"""
SELECT mes_competencia, CAST(floor(valor_parcela / 100) * 100 AS BIGINT) AS faixa,
       CAST(count(*) AS BIGINT) AS linhas,
       CAST(round(sum(CAST(valor_parcela AS DECIMAL(18,6))), 2) AS DECIMAL(28,2)) AS valor
FROM ({TYPED_PAYMENTS_SQL}) WHERE valor_parcela IS NOT NULL
GROUP BY mes_competencia, faixa
"""

# Share of each state's municipalities paid per month.
STATE_COVERAGE_SQL = f"""
WITH p AS (
  SELECT DISTINCT f.Cod_Municipio_Siafi, f.mes_competencia, m.uf
  FROM ({PAYMENTS_ROLLUP_SQL}) f JOIN municipalities m USING (Cod_Municipio_Siafi)
  WHERE f.mes_competencia BETWEEN 100000 AND 999999 AND f.mes_competencia % 100 BETWEEN 1 AND 12
), k AS (SELECT uf, count(*) AS municipios_uf FROM municipalities GROUP BY uf)
SELECT k.uf, m.mes_competencia, CAST(count(p.uf) AS BIGINT) AS municipios_pagos,
       CAST(k.municipios_uf AS BIGINT) AS municipios_uf, count(p.uf) / k.municipios_uf AS cobertura
FROM k CROSS JOIN (SELECT DISTINCT mes_competencia FROM p) m
LEFT JOIN p ON p.uf = k.uf AND p.mes_competencia = m.mes_competencia
GROUP BY k.uf, m.mes_competencia, k.municipios_uf
"""

# What the uplift added per municipality over uplifted months.
UPLIFT_EFFECT_SQL = f"""
SELECT Cod_Municipio_Siafi, CAST(count(DISTINCT mes_competencia) AS BIGINT) AS meses,
       CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS valor,
       CAST(sum(valor_total_pago_novo) AS DECIMAL(28,2)) AS valor_novo,
       CAST(sum(valor_total_pago_novo) AS DECIMAL(28,2)) - CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS acrescimo
FROM ({PAYMENTS_ROLLUP_SQL})
WHERE Cod_Municipio_Siafi IS NOT NULL AND mes_competencia >= 202607
  AND mes_competencia BETWEEN 100000 AND 999999 AND mes_competencia % 100 BETWEEN 1 AND 12
GROUP BY Cod_Municipio_Siafi
"""
