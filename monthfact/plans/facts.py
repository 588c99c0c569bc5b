"""Jobs that build, conform and report fact rows from the payment and fact tables in a folder.

The SQL constants state the same results for DuckDB over views named after
the tables; the test suite compares the two.

`base_dir` holds one Parquet file per table: `payments` (current layout raw
lines), `payments_legacy` (older layout), `reduced_slices` (pre-aggregated
uploads) and `fact_history` (the fact table as it stands).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.functions import adjust_amount, infer_gender, month_start
from monthfact.operators.conform import (
    align_to_schema,
    conform_reduced,
    header_mapping,
    project_payments,
    union_batches,
)
from monthfact.operators.rollup import (
    batch_from_layouts,
    control_totals,
    distinct_months,
    filter_months,
    monthly_rollup,
    preview,
    sort_slice,
)
from monthfact.operators.table import canonical_order
from monthfact.schema import CODE, MONTH
from monthfact.sources.tables import read_table


def payments_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact row per month, municipality, state and inferred gender of the raw payments."""
    return monthly_rollup(project_payments(read_table(spark, base_dir, "payments")))


def month_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct payment month with the first day of that month (null when invalid)."""
    months = read_table(spark, base_dir, "payments").select(MONTH).distinct()
    return months.select(MONTH, month_start(MONTH).alias("Data"))


def name_genders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct payee name with the gender label the fact table's rule infers from it."""
    names = read_table(spark, base_dir, "payments").select("nome_favorecido").distinct()
    return names.select("nome_favorecido", infer_gender("nome_favorecido").alias("Genero"))


def fact_and_slice_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows of the table and of the uploaded slices, code spellings reconciled."""
    history = read_table(spark, base_dir, "fact_history").select(MONTH, CODE, "Genero", "valor_total_pago")
    slices = conform_reduced(read_table(spark, base_dir, "reduced_slices")).select(
        MONTH, CODE, "Genero", "valor_total_pago"
    )
    return history.unionByName(slices)


def adjusted_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated uplift applied to every fact total of the table and of the slices.

    The supplied adjusted total is ignored; a row whose month is unknown gets no
    adjusted value.
    """
    rows = fact_and_slice_rows(spark, base_dir)
    return rows.select(
        MONTH,
        CODE,
        "Genero",
        "valor_total_pago",
        F.when(F.col(MONTH).isNotNull(), adjust_amount("valor_total_pago", MONTH)).alias("ajustado"),
    )


def slice_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The months present in the uploaded slices."""
    return distinct_months(read_table(spark, base_dir, "reduced_slices"))


def history_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals of every month of the fact table, newest first."""
    return control_totals(read_table(spark, base_dir, "fact_history"))


def sorted_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed slice rows ordered by state, municipality and gender."""
    return sort_slice(conform_reduced(read_table(spark, base_dir, "reduced_slices")))


def rollup_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows of the payments rollup in grain order."""
    return preview(payments_rollup(spark, base_dir))


def typed_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-layout raw lines cast to the seven typed rollup columns."""
    return project_payments(read_table(spark, base_dir, "payments"))


def typed_legacy_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older-layout raw lines with normalized, aliased headers, cast to the seven typed columns."""
    return project_payments(read_table(spark, base_dir, "payments_legacy"))


def both_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw lines of both layouts, tagged 'atual' or 'antigo', with every repeat kept."""
    current = typed_payments(spark, base_dir).select(F.lit("atual").alias("layout"), "*")
    legacy = typed_legacy_payments(spark, base_dir).select(F.lit("antigo").alias("layout"), "*")
    return union_batches([current, legacy])


def rollup_both_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rollup over raw lines of both layouts; a group present in both appears once."""
    return monthly_rollup(both_layouts(spark, base_dir).drop("layout"))


def facts_from_every_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """One batch of every source: each table is rolled up or conformed as its columns tell; repeats are kept."""
    return batch_from_layouts(
        [read_table(spark, base_dir, name) for name in ("payments", "payments_legacy", "reduced_slices")])


def conformed_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded slice rows cast to the nine fact columns, repeats kept."""
    return conform_reduced(read_table(spark, base_dir, "reduced_slices"))


def legacy_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each older-layout header with its normalized and final (aliased) spelling."""
    df = read_table(spark, base_dir, "payments_legacy")
    rows = header_mapping(df.columns)
    return spark.createDataFrame(rows, "original string, normalized string, final string")


def slices_aligned_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased slice columns given the fact table's spelling and types, extras kept."""
    batch = read_table(spark, base_dir, "reduced_slices")
    batch = batch.toDF(*[c.lower() for c in batch.columns])
    target = read_table(spark, base_dir, "fact_history").schema
    return align_to_schema(batch, target)


def history_months(spark: SparkSession, base_dir: str, months=(202406, 202412)) -> DataFrame:
    """Fact table rows of the given months."""
    return filter_months(read_table(spark, base_dir, "fact_history"), months)


def history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table in canonical column order."""
    return canonical_order(read_table(spark, base_dir, "fact_history"))


# DuckDB statements over views named after the tables.

# Current-layout raw lines typed as the rollup reads them.
TYPED_PAYMENTS_SQL = """
SELECT mes_competencia, uf, nome_municipio,
       TRY_CAST(trim(cod_municipio_siafi, ' ') AS INTEGER) AS Cod_Municipio_Siafi,
       nome_favorecido, nis_favorecido, valor_parcela
FROM payments
"""

# Older-layout raw lines with aliased headers and typed month, code and amount.
TYPED_LEGACY_PAYMENTS_SQL = """
SELECT TRY_CAST(mes_referencia AS INTEGER) AS mes_competencia, uf, nome_municipio,
       TRY_CAST(trim(codigo_municipio_siafi, ' ') AS INTEGER) AS Cod_Municipio_Siafi,
       nome_favorecido, nis_favorecido, TRY_CAST(valor_parcela AS DOUBLE) AS valor_parcela
FROM payments_legacy
"""


def rollup_sql(lines: str) -> str:
    """The monthly rollup over a query returning typed payment lines."""
    return f"""
WITH l AS (
  SELECT mes_competencia AS m, uf, nome_municipio, Cod_Municipio_Siafi AS code,
         CASE WHEN ends_with(split_part(trim(nome_favorecido, ' '), ' ', 1), 'A')
                OR ends_with(split_part(trim(nome_favorecido, ' '), ' ', 1), 'a')
              THEN 'Feminino' ELSE 'Masculino' END AS Genero,
         nis_favorecido, CAST(valor_parcela AS DECIMAL(18,6)) AS v
  FROM ({lines})
), g AS (
  SELECT m, Genero, nome_municipio, code, uf,
         CAST(count(nis_favorecido) AS BIGINT) AS total_beneficiarios,
         CAST(round(sum(v), 2) AS DECIMAL(18,2)) AS valor_total_pago
  FROM l GROUP BY m, Genero, nome_municipio, code, uf
)
SELECT CASE WHEN m BETWEEN 100000 AND 999999 AND m % 100 BETWEEN 1 AND 12
            THEN make_date(CAST(m // 100 AS INTEGER), CAST(m % 100 AS INTEGER), 1) END AS Data,
       Genero, m AS mes_competencia, nome_municipio, code AS Cod_Municipio_Siafi,
       total_beneficiarios, uf, valor_total_pago,
       CAST(CASE WHEN m >= 202607 THEN round(valor_total_pago * 1.1504, 2)
                 ELSE valor_total_pago END AS DECIMAL(18,2)) AS valor_total_pago_novo
FROM g
"""


# One fact row per month, municipality, state and inferred gender of the raw payments.
PAYMENTS_ROLLUP_SQL = rollup_sql(TYPED_PAYMENTS_SQL)

# Typed lines of both layouts, tagged with the layout they came from.
BOTH_LAYOUTS_SQL = f"""
SELECT 'atual' AS layout, * FROM ({TYPED_PAYMENTS_SQL})
UNION ALL
SELECT 'antigo' AS layout, * FROM ({TYPED_LEGACY_PAYMENTS_SQL})
"""

# The rollup over raw lines of both layouts together.
ROLLUP_BOTH_LAYOUTS_SQL = rollup_sql(
    f"SELECT * FROM ({TYPED_PAYMENTS_SQL}) UNION ALL SELECT * FROM ({TYPED_LEGACY_PAYMENTS_SQL})"
)

# Slice rows cast to the nine fact columns, code spellings reconciled.
CONFORMED_SLICES_SQL = """
SELECT Data, Genero, mes_competencia, nome_municipio,
       coalesce(Cod_Municipio_Siafi, codigo_municipio_siafi) AS Cod_Municipio_Siafi,
       total_beneficiarios, uf, valor_total_pago, valor_total_pago_novo
FROM reduced_slices
"""

# Rolled-up raw lines of both layouts followed by conformed slice rows.
FACTS_FROM_EVERY_SOURCE_SQL = f"""
SELECT * FROM ({ROLLUP_BOTH_LAYOUTS_SQL})
UNION ALL
SELECT * FROM ({CONFORMED_SLICES_SQL})
"""

# Distinct payment months with their first day.
MONTH_STARTS_SQL = """
SELECT m AS mes_competencia,
       CASE WHEN m BETWEEN 100000 AND 999999 AND m % 100 BETWEEN 1 AND 12
            THEN make_date(CAST(m // 100 AS INTEGER), CAST(m % 100 AS INTEGER), 1) END AS Data
FROM (SELECT DISTINCT mes_competencia AS m FROM payments)
"""

# Distinct payee names with their inferred gender.
NAME_GENDERS_SQL = """
SELECT nome_favorecido,
       CASE WHEN ends_with(split_part(trim(nome_favorecido, ' '), ' ', 1), 'A')
              OR ends_with(split_part(trim(nome_favorecido, ' '), ' ', 1), 'a')
            THEN 'Feminino' ELSE 'Masculino' END AS Genero
FROM (SELECT DISTINCT nome_favorecido FROM payments)
"""

# The dated uplift applied to fact totals of the table and of the slices.
ADJUSTED_TOTALS_SQL = """
WITH r AS (
  SELECT mes_competencia, Cod_Municipio_Siafi, Genero, valor_total_pago FROM fact_history
  UNION ALL
  SELECT mes_competencia, coalesce(Cod_Municipio_Siafi, codigo_municipio_siafi), Genero, valor_total_pago
  FROM reduced_slices
)
SELECT mes_competencia, Cod_Municipio_Siafi, Genero, valor_total_pago,
       CAST(CASE WHEN mes_competencia IS NULL THEN NULL
                 WHEN mes_competencia >= 202607 THEN round(valor_total_pago * 1.1504, 2)
                 ELSE valor_total_pago END AS DECIMAL(18,2)) AS ajustado
FROM r
"""

# Months present in the uploaded slices.
SLICE_MONTHS_SQL = "SELECT DISTINCT mes_competencia FROM reduced_slices"

# Control totals of every month of the fact table.
HISTORY_CONTROL_TOTALS_SQL = """
SELECT mes_competencia, CAST(count(*) AS BIGINT) AS total_linhas_agregadas,
       CAST(sum(total_beneficiarios) AS BIGINT) AS soma_beneficiarios,
       CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS soma_valor_pago
FROM fact_history GROUP BY mes_competencia ORDER BY mes_competencia DESC
"""

# Fact table rows of months 202406 and 202412.
HISTORY_MONTHS_SQL = "SELECT * FROM fact_history WHERE mes_competencia IN (202406, 202412)"

# The first five rows of the payments rollup in grain order, nulls first.
ROLLUP_PREVIEW_SQL = f"""
SELECT * FROM ({PAYMENTS_ROLLUP_SQL})
ORDER BY Data NULLS FIRST, Genero NULLS FIRST, mes_competencia NULLS FIRST, nome_municipio NULLS FIRST,
         Cod_Municipio_Siafi NULLS FIRST, uf NULLS FIRST
LIMIT 5
"""

# Lower-cased slice columns in the fact table's spelling and types, extras kept.
SLICES_ALIGNED_TO_TABLE_SQL = """
SELECT Data, Genero, mes_competencia, nome_municipio, Cod_Municipio_Siafi, codigo_municipio_siafi,
       total_beneficiarios, uf, valor_total_pago, valor_total_pago_novo, arquivo_origem
FROM reduced_slices
"""

# The fact table in canonical column order.
HISTORY_TABLE_SQL = """
SELECT Data, Genero, mes_competencia, nome_municipio, Cod_Municipio_Siafi, total_beneficiarios, uf,
       valor_total_pago, valor_total_pago_novo, dt_carga
FROM fact_history
"""

# Conformed slice rows in slice order (rows tied on the three keys may come in any order).
SORTED_SLICES_SQL = f"""
SELECT * FROM ({CONFORMED_SLICES_SQL})
ORDER BY uf NULLS LAST, nome_municipio NULLS LAST, Genero NULLS LAST
"""

# Older-layout headers with their normalized and aliased spelling.
LEGACY_HEADERS_SQL = """
WITH h AS (SELECT column_name AS original FROM (DESCRIBE SELECT * FROM payments_legacy)),
n AS (
  SELECT original, replace(replace(lower(trim(strip_accents(original), ' ')), ' ', '_'), '-', '_') AS normalized
  FROM h
)
SELECT original, normalized,
       CASE WHEN normalized = 'codigo_municipio_siafi'
                 AND NOT EXISTS (SELECT 1 FROM n WHERE normalized = 'cod_municipio_siafi')
            THEN 'cod_municipio_siafi'
            WHEN normalized = 'mes_referencia'
                 AND NOT EXISTS (SELECT 1 FROM n WHERE normalized = 'mes_competencia')
            THEN 'mes_competencia'
            ELSE normalized END AS final
FROM n
"""
