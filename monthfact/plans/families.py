"""Jobs over payments to families, each with a DuckDB statement of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.operators import families
from monthfact.operators.table import read_fact_table, replace_months, stage_rows
from monthfact.plans.loads import LoadResult
from monthfact.schema import CODE, MONTH, TOTAL_TYPE
from monthfact.sources.tables import fresh_location, read_table


def residences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each family lived and when, one row per unbroken stay in a municipality."""
    return families.residence_history(read_table(spark, base_dir, "family_payments"))


def benefit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benefit components of a family rose, fell, began or ended from one paid month to the next."""
    return families.benefit_changes(read_table(spark, base_dir, "family_payments"))


def daily_benefits(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was paid per day and benefit type, with the running total of the month."""
    return families.daily_benefit_totals(read_table(spark, base_dir, "family_payments"))


def load_family_payments(spark: SparkSession, lines: DataFrame, table_path: str) -> LoadResult:
    """Load family payments into monthly facts per municipality and benefit type; their months are replaced whole.

    Lines without a valid month, or whose components don't add up to the amount paid, are written aside with their
    reasons and the others load. Returns the loaded months, their control totals and the folder of the lines set aside.
    """
    judged = spark.read.parquet(stage_rows(families.judged_payments(lines), "family-payments"))
    loadable = F.size("motivos") == 0
    aside = fresh_location(spark, "quarantine")
    judged.where(~loadable).write.parquet(aside)
    months = replace_months(spark, families.family_facts(judged.where(loadable)), table_path)
    if not months:
        return LoadResult([], None, aside)
    totals = (
        read_fact_table(spark, table_path).where(F.col(MONTH).isin(months)).groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("linhas"), F.sum("componentes").alias("componentes"),
             F.sum("valor_total_pago").cast(TOTAL_TYPE).alias("valor"))
        .orderBy(F.col(MONTH).desc())
    )
    return LoadResult(months, totals, aside)


def loaded_family_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new table of monthly facts per municipality and benefit type after loading all family payments."""
    path = fresh_location(spark, "family-facts")
    result = load_family_payments(spark, read_table(spark, base_dir, "family_payments"), path)
    columns = [MONTH, CODE, "tipo", "familias", "componentes", "valor_total_pago", "valor_total_pago_novo"]
    if not result.months:
        return families.family_facts(read_table(spark, base_dir, "family_payments").where(F.lit(False)))
    return read_fact_table(spark, path).select(*columns)


_VALID = "mes_competencia BETWEEN 100000 AND 999999 AND mes_competencia % 100 BETWEEN 1 AND 12"

# Stays are runs of equal municipalities: the family's month number minus the number within its municipality.
RESIDENCES_SQL = f"""
WITH l AS (
  SELECT id_familia, mes_competencia AS m, data_pagamento AS d,
         TRY_CAST(trim(cod_municipio_siafi, ' ') AS INTEGER) AS code
  FROM family_payments WHERE id_familia IS NOT NULL AND {_VALID}
), monthly AS (
  SELECT id_familia, m, code FROM l WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_familia, m ORDER BY d DESC NULLS LAST, code DESC) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY id_familia ORDER BY m)
          - row_number() OVER (PARTITION BY id_familia, code ORDER BY m) AS run,
         max(m) OVER (PARTITION BY id_familia) AS latest
  FROM monthly
)
SELECT id_familia, CAST(min(m) AS INTEGER) AS inicio, CAST(max(m) AS INTEGER) AS fim, code AS Cod_Municipio_Siafi,
       count(*) AS meses, max(m) = max(latest) AS atual
FROM runs GROUP BY id_familia, code, run
"""

# Every family month with every benefit type of it or of the month before.
BENEFIT_CHANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM family_payments
), v AS (
  SELECT * FROM r WHERE id_familia IS NOT NULL AND {_VALID}
), months AS (
  SELECT id_familia, mes_competencia AS m, lag(mes_competencia) OVER (PARTITION BY id_familia ORDER BY mes_competencia) AS p
  FROM (SELECT DISTINCT id_familia, mes_competencia FROM v)
), parts AS (
  SELECT id_familia, mes_competencia AS m, upper(b.tipo) AS tipo, coalesce(sum(b.valor), 0) AS valor
  FROM (SELECT id_familia, mes_competencia, unnest(beneficios) AS b FROM v) WHERE b IS NOT NULL GROUP BY ALL
), both_months AS (
  SELECT id_familia, months.m, p, tipo, valor, 0 AS earlier FROM months JOIN parts USING (id_familia, m)
  UNION ALL
  SELECT months.id_familia, months.m, p, tipo, 0, valor
  FROM months JOIN parts ON months.id_familia = parts.id_familia AND months.p = parts.m
)
SELECT id_familia, m AS mes_competencia, tipo, p AS mes_anterior, CAST(sum(earlier) AS DECIMAL(28,2)) AS valor_anterior,
       CAST(sum(valor) AS DECIMAL(28,2)) AS valor, CAST(sum(valor) - sum(earlier) AS DECIMAL(29,2)) AS variacao
FROM both_months WHERE p IS NOT NULL GROUP BY id_familia, m, p, tipo HAVING sum(valor) <> sum(earlier)
"""

DAILY_BENEFITS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM family_payments
), d AS (
  SELECT data_pagamento, upper(b.tipo) AS tipo, count(DISTINCT id_familia) AS familias, count(*) AS componentes,
         coalesce(sum(b.valor), 0) AS valor
  FROM (SELECT data_pagamento, id_familia, unnest(beneficios) AS b FROM r WHERE data_pagamento IS NOT NULL)
  WHERE b IS NOT NULL GROUP BY data_pagamento, upper(b.tipo)
)
SELECT data_pagamento, tipo, familias, componentes, CAST(valor AS DECIMAL(28,2)) AS valor,
       CAST((SELECT sum(e.valor) FROM d e WHERE e.tipo IS NOT DISTINCT FROM d.tipo AND e.data_pagamento <= d.data_pagamento
             AND date_trunc('month', e.data_pagamento) = date_trunc('month', d.data_pagamento)) AS DECIMAL(38,2))
       AS acumulado_mes
FROM d
"""

LOADED_FAMILY_FACTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM family_payments
), good AS (
  SELECT * FROM r WHERE {_VALID}
    AND valor_pago = coalesce(list_sum(list_transform(beneficios, lambda b: CAST(b.valor AS DECIMAL(28,2)))), 0)
), parts AS (
  SELECT mes_competencia, TRY_CAST(trim(cod_municipio_siafi, ' ') AS INTEGER) AS code, id_familia, unnest(beneficios) AS b
  FROM good
), facts AS (
  SELECT mes_competencia, code, upper(b.tipo) AS tipo, count(DISTINCT id_familia) AS familias, count(*) AS componentes,
         CAST(coalesce(sum(b.valor), 0) AS DECIMAL(28,2)) AS total
  FROM parts WHERE b IS NOT NULL GROUP BY mes_competencia, code, upper(b.tipo)
)
SELECT mes_competencia, code AS Cod_Municipio_Siafi, tipo, familias, componentes, total AS valor_total_pago,
       CAST(CASE WHEN mes_competencia >= 202607 THEN round(total * 1.1504, 2) ELSE total END AS DECIMAL(28,2))
       AS valor_total_pago_novo
FROM facts
"""

# The latest payments of a family are those that tie for its last month and, within it, its last day.
FAMILY_REGISTER_SQL = f"""
WITH v AS (
  SELECT *, min(mes_competencia) OVER (PARTITION BY id_familia) AS first_month,
         rank() OVER (PARTITION BY id_familia ORDER BY mes_competencia DESC, data_pagamento DESC NULLS LAST) AS age
  FROM family_payments WHERE id_familia IS NOT NULL AND {_VALID}
)
SELECT id_familia, min(first_month) AS primeiro_mes, max(mes_competencia) AS mes_competencia,
       max(data_pagamento) AS data_pagamento, max(nis_responsavel) AS nis_responsavel, max(uf) AS uf,
       max(cod_municipio_siafi) AS cod_municipio_siafi, max(valor_pago) AS valor_pago
FROM v WHERE age = 1 GROUP BY id_familia
"""
