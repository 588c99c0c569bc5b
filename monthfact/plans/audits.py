"""Delivery and table checks: validation, quarantine, repeats, re-sent files, late lines, geography.

Each SQL constant states the same result for DuckDB over views named after the
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthfact.operators import geography as G
from monthfact.operators import quality as Q
from monthfact.operators.conform import conform_reduced, project_payments
from monthfact.plans.facts import PAYMENTS_ROLLUP_SQL, TYPED_PAYMENTS_SQL, payments_rollup
from monthfact.sources.tables import fresh_location, read_table


def raw_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing file: lines failing each validation rule."""
    return Q.validate_raw_payments(read_table(spark, base_dir, "payments"))


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that cannot be loaded, written to their own table with the reason, read back."""
    _, bad = Q.split_bad_lines(read_table(spark, base_dir, "payments"))
    location = fresh_location(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def slice_raw_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded slices against the raw rollup, key by key, for months present in both."""
    slices = conform_reduced(read_table(spark, base_dir, "reduced_slices"))
    return Q.reconcile_slices_with_raw(slices, payments_rollup(spark, base_dir))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw line values occurring more than once, within or across files."""
    return Q.duplicate_payment_lines(read_table(spark, base_dir, "payments"))


def resent_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of which at least a third was delivered again in another file."""
    return Q.resent_files(read_table(spark, base_dir, "payments"))


def monthly_totals_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each paid month's total grew as later files arrived."""
    return Q.totals_as_known(read_table(spark, base_dir, "payments"))


def rollup_with_repaired_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly facts per municipality of the dimension, after repairing codes and names."""
    return G.repaired_rollup(project_payments(read_table(spark, base_dir, "payments")),
                             read_table(spark, base_dir, "municipalities"))


def lines_arriving_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines paid in a month before their file's month, per file and month."""
    return Q.late_lines(read_table(spark, base_dir, "payments"))


def retroactive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments for an earlier reference month, per paid month and delay."""
    return Q.retroactive_payments(read_table(spark, base_dir, "payments"))


def name_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payee-name defects per paid month."""
    return Q.name_quality_report(read_table(spark, base_dir, "payments"))


def history_grain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grain keys of the fact table held by more than one row."""
    return Q.grain_violations(read_table(spark, base_dir, "fact_history"))


def history_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact table rows with the municipality dimension attached and a match flag."""
    fact = read_table(spark, base_dir, "fact_history").drop("dt_carga")
    return G.align_geography(fact, read_table(spark, base_dir, "municipalities"))


def unknown_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality codes of raw payments missing from the dimension, with their volume."""
    lines = project_payments(read_table(spark, base_dir, "payments"))
    return G.geography_orphans(lines, read_table(spark, base_dir, "municipalities"))


def mismatched_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines whose state differs from the dimension's state for their code."""
    lines = project_payments(read_table(spark, base_dir, "payments"))
    return G.state_mismatch(lines, read_table(spark, base_dir, "municipalities"))


# DuckDB statements over views named after the tables.

_VALID = "mes_competencia BETWEEN 100000 AND 999999 AND mes_competencia % 100 BETWEEN 1 AND 12"
_CODE = "TRY_CAST(trim(cod_municipio_siafi, ' ') AS INTEGER)"
_CENTS = "CAST(round(sum(CAST(valor_parcela AS DECIMAL(18,6))), 2) AS DECIMAL(28,2))"
_LINE = ("mes_competencia, mes_referencia, uf, cod_municipio_siafi, nome_municipio, cpf_favorecido, "
         "nis_favorecido, nome_favorecido, valor_parcela")

# Per landing file: lines failing each rule.
RAW_VALIDATION_SQL = f"""
SELECT arquivo_origem, CAST(count(*) AS BIGINT) AS linhas,
  CAST(sum(CASE WHEN mes_competencia IS NULL OR NOT ({_VALID}) THEN 1 ELSE 0 END) AS BIGINT) AS mes_invalido,
  CAST(sum(CASE WHEN {_CODE} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS codigo_invalido,
  CAST(sum(CASE WHEN nis_favorecido IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_nis,
  CAST(sum(CASE WHEN nome_favorecido IS NULL OR trim(nome_favorecido, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS nome_vazio,
  CAST(sum(CASE WHEN valor_parcela IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS valor_nulo,
  CAST(sum(CASE WHEN valor_parcela < 0 THEN 1 ELSE 0 END) AS BIGINT) AS valor_negativo
FROM payments GROUP BY arquivo_origem
"""

# Raw lines set aside, with the first failing rule.
QUARANTINED_LINES_SQL = f"""
SELECT *, CASE WHEN mes_competencia IS NULL OR NOT ({_VALID}) THEN 'mes'
               WHEN {_CODE} IS NULL THEN 'municipio' ELSE 'valor' END AS motivo
FROM payments
WHERE mes_competencia IS NULL OR NOT ({_VALID}) OR {_CODE} IS NULL OR valor_parcela IS NULL
"""

# Slice figures against raw-rollup figures per key, months in both.
SLICE_RAW_RECONCILIATION_SQL = f"""
WITH s0 AS (
  SELECT Genero, mes_competencia, nome_municipio,
         coalesce(Cod_Municipio_Siafi, codigo_municipio_siafi) AS Cod_Municipio_Siafi, uf,
         total_beneficiarios, valor_total_pago FROM reduced_slices
), r0 AS ({PAYMENTS_ROLLUP_SQL}),
both_m AS (SELECT DISTINCT mes_competencia FROM s0 INTERSECT SELECT DISTINCT mes_competencia FROM r0),
s AS (
  SELECT Genero, mes_competencia, nome_municipio, Cod_Municipio_Siafi, uf,
         CAST(sum(total_beneficiarios) AS BIGINT) AS b, CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS v
  FROM s0 WHERE mes_competencia IN (SELECT mes_competencia FROM both_m) GROUP BY ALL
), r AS (
  SELECT Genero, mes_competencia, nome_municipio, Cod_Municipio_Siafi, uf,
         CAST(sum(total_beneficiarios) AS BIGINT) AS b, CAST(sum(valor_total_pago) AS DECIMAL(28,2)) AS v
  FROM r0 WHERE mes_competencia IN (SELECT mes_competencia FROM both_m) GROUP BY ALL
)
SELECT coalesce(s.Genero, r.Genero) AS Genero, coalesce(s.mes_competencia, r.mes_competencia) AS mes_competencia,
       coalesce(s.nome_municipio, r.nome_municipio) AS nome_municipio,
       coalesce(s.Cod_Municipio_Siafi, r.Cod_Municipio_Siafi) AS Cod_Municipio_Siafi,
       coalesce(s.uf, r.uf) AS uf,
       s.b AS beneficiarios_fatia, r.b AS beneficiarios_bruto, s.v AS valor_fatia, r.v AS valor_bruto
FROM s FULL OUTER JOIN r
  ON s.Genero IS NOT DISTINCT FROM r.Genero AND s.mes_competencia IS NOT DISTINCT FROM r.mes_competencia
 AND s.nome_municipio IS NOT DISTINCT FROM r.nome_municipio
 AND s.Cod_Municipio_Siafi IS NOT DISTINCT FROM r.Cod_Municipio_Siafi AND s.uf IS NOT DISTINCT FROM r.uf
"""

# Line values occurring more than once.
REPEATED_LINES_SQL = f"""
SELECT {_LINE}, CAST(count(*) AS BIGINT) AS ocorrencias, CAST(count(DISTINCT arquivo_origem) AS BIGINT) AS arquivos
FROM payments GROUP BY ALL HAVING count(*) > 1
"""

# Ordered pairs of files where B holds every line of A at least as often.
RESENT_DELIVERIES_SQL = f"""
WITH c AS (
  SELECT arquivo_origem AS f, {_LINE}, count(*) AS n FROM payments GROUP BY ALL
), a AS (SELECT f, sum(n) AS lines FROM c GROUP BY f),
m AS (
  SELECT x.f AS fa, y.f AS fb, sum(least(x.n, y.n)) AS shared
  FROM c x JOIN c y
    ON x.f <> y.f
   AND x.mes_competencia IS NOT DISTINCT FROM y.mes_competencia
   AND x.mes_referencia IS NOT DISTINCT FROM y.mes_referencia
   AND x.uf IS NOT DISTINCT FROM y.uf
   AND x.cod_municipio_siafi IS NOT DISTINCT FROM y.cod_municipio_siafi
   AND x.nome_municipio IS NOT DISTINCT FROM y.nome_municipio
   AND x.cpf_favorecido IS NOT DISTINCT FROM y.cpf_favorecido
   AND x.nis_favorecido IS NOT DISTINCT FROM y.nis_favorecido
   AND x.nome_favorecido IS NOT DISTINCT FROM y.nome_favorecido
   AND x.valor_parcela IS NOT DISTINCT FROM y.valor_parcela
  GROUP BY x.f, y.f
)
SELECT m.fa AS arquivo_a, m.fb AS arquivo_b, CAST(a.lines AS BIGINT) AS linhas_a, CAST(b.lines AS BIGINT) AS linhas_b,
       CAST(m.shared AS BIGINT) AS linhas_comuns
FROM m JOIN a ON a.f = m.fa JOIN a b ON b.f = m.fb
WHERE 3 * m.shared >= a.lines
"""

MONTHLY_TOTALS_AS_KNOWN_SQL = """
WITH l AS (
  SELECT mes_competencia, CAST(valor_parcela AS DECIMAL(18,6)) AS v,
         TRY_CAST(nullif(regexp_extract(regexp_extract(arquivo_origem, '[^/]*$'), '(\\d{6})', 1), '') AS INTEGER) AS f
  FROM payments WHERE mes_competencia BETWEEN 100000 AND 999999 AND mes_competencia % 100 BETWEEN 1 AND 12
), k AS (SELECT DISTINCT mes_competencia, f FROM l WHERE f IS NOT NULL)
SELECT k.mes_competencia, k.f AS mes_arquivo, count(*) FILTER (l.f = k.f) AS linhas,
       CAST(round(sum(v) FILTER (l.f = k.f), 2) AS DECIMAL(28,2)) AS valor,
       count(*) FILTER (l.f <= k.f) AS linhas_acumuladas,
       CAST(round(sum(v) FILTER (l.f <= k.f), 2) AS DECIMAL(28,2)) AS valor_acumulado,
       count(*) FILTER (l.f <= k.f) / count(l.f) AS fracao
FROM k JOIN l ON l.mes_competencia = k.mes_competencia GROUP BY k.mes_competencia, k.f
"""

_PLAIN = "lower(strip_accents(trim({}, ' ')))"
_NAME_AND_STATE = f"{_PLAIN.format('nome_municipio')} AS name, {_PLAIN.format('uf')} AS state"

ROLLUP_WITH_REPAIRED_KEYS_SQL = f"""
WITH l AS (
  SELECT mes_competencia AS m, TRY_CAST(trim(cod_municipio_siafi, ' ') AS INTEGER) AS code, {_NAME_AND_STATE},
         split_part(trim(nome_favorecido, ' '), ' ', 1) AS given_name, nis_favorecido,
         CAST(valor_parcela AS DECIMAL(18,6)) AS v
  FROM payments
), d AS (
  SELECT *, {_NAME_AND_STATE} FROM municipalities
), single AS (
  SELECT name, state, min(Cod_Municipio_Siafi) AS named FROM d GROUP BY name, state HAVING count(*) = 1
), placed AS (
  SELECT l.*, coalesce(c.Cod_Municipio_Siafi, named) AS place,
         c.Cod_Municipio_Siafi IS NULL AND named IS NOT NULL AS repaired,
         CASE WHEN ends_with(given_name, 'A') OR ends_with(given_name, 'a') THEN 'Feminino' ELSE 'Masculino' END AS Genero
  FROM l LEFT JOIN d c ON c.Cod_Municipio_Siafi = l.code LEFT JOIN single s ON s.name = l.name AND s.state = l.state
), g AS (
  SELECT m, Genero, place, count(nis_favorecido) AS n, CAST(round(sum(v), 2) AS DECIMAL(18,2)) AS total,
         count(*) FILTER (repaired) AS repaired
  FROM placed GROUP BY m, Genero, place
)
SELECT CASE WHEN m BETWEEN 100000 AND 999999 AND m % 100 BETWEEN 1 AND 12
            THEN make_date(CAST(m // 100 AS INTEGER), CAST(m % 100 AS INTEGER), 1) END AS Data,
       Genero, m AS mes_competencia, nome_municipio, place AS Cod_Municipio_Siafi, n AS total_beneficiarios, uf,
       total AS valor_total_pago,
       CAST(CASE WHEN m >= 202607 THEN round(total * 1.1504, 2) ELSE total END AS DECIMAL(18,2)) AS valor_total_pago_novo,
       repaired AS linhas_reparadas
FROM g LEFT JOIN municipalities ON Cod_Municipio_Siafi = place
"""

# Late lines per file and paid month.
LATE_LINES_SQL = f"""
WITH t AS (
  SELECT *, TRY_CAST(regexp_extract(regexp_extract(arquivo_origem, '[^/]*$'), '(\\d{{6}})', 1) AS INTEGER) AS mes_arquivo
  FROM payments
)
SELECT arquivo_origem, mes_competencia, mes_arquivo, CAST(count(*) AS BIGINT) AS linhas, {_CENTS} AS valor
FROM t WHERE mes_competencia IS NOT NULL AND mes_competencia < mes_arquivo
GROUP BY arquivo_origem, mes_competencia, mes_arquivo
"""

# Payments for earlier reference months per paid month and delay.
RETROACTIVE_SQL = f"""
SELECT mes_competencia,
       CAST(((mes_competencia // 100) * 12 + mes_competencia % 100)
            - ((mes_referencia // 100) * 12 + mes_referencia % 100) AS INTEGER) AS atraso,
       CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT nis_favorecido) AS BIGINT) AS pessoas,
       {_CENTS} AS valor
FROM payments
WHERE {_VALID} AND mes_referencia BETWEEN 100000 AND 999999 AND mes_referencia % 100 BETWEEN 1 AND 12
  AND mes_referencia < mes_competencia
GROUP BY ALL
"""

# Payee-name defects per paid month.
NAME_QUALITY_SQL = """
SELECT mes_competencia, CAST(count(*) AS BIGINT) AS linhas,
  CAST(count(*) FILTER (WHERE nome_favorecido IS NULL) AS BIGINT) AS nulo,
  CAST(count(*) FILTER (WHERE trim(nome_favorecido, ' ') = '') AS BIGINT) AS vazio,
  CAST(count(*) FILTER (WHERE nome_favorecido <> trim(nome_favorecido, ' ')) AS BIGINT) AS espacos_borda,
  CAST(count(*) FILTER (WHERE regexp_matches(nome_favorecido, '[^\\x00-\\x7F]')) AS BIGINT) AS nao_ascii,
  CAST(count(*) FILTER (WHERE contains(nome_favorecido, chr(9)) OR contains(nome_favorecido, chr(160))) AS BIGINT)
    AS espaco_especial,
  CAST(count(*) FILTER (WHERE regexp_matches(nome_favorecido, '[a-z]')) AS BIGINT) AS minusculas
FROM payments GROUP BY mes_competencia
"""

# Grain keys held by more than one fact row.
GRAIN_VIOLATIONS_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM fact_history GROUP BY ALL)
SELECT Data, Genero, mes_competencia, nome_municipio, Cod_Municipio_Siafi, uf,
       CAST(sum(n) AS BIGINT) AS linhas, count(*) = 1 AS identicas
FROM r GROUP BY Data, Genero, mes_competencia, nome_municipio, Cod_Municipio_Siafi, uf
HAVING sum(n) > 1
"""

# Fact rows with the municipality dimension attached.
HISTORY_GEOGRAPHY_SQL = """
SELECT f.Data, f.Genero, f.mes_competencia, f.nome_municipio, f.Cod_Municipio_Siafi, f.total_beneficiarios,
       f.uf, f.valor_total_pago, f.valor_total_pago_novo, m.cod_ibge, m.nome_municipio AS nome_ibge,
       m.cod_ibge IS NOT NULL AS casado
FROM fact_history f LEFT JOIN municipalities m
  ON f.Cod_Municipio_Siafi = m.Cod_Municipio_Siafi AND f.uf = m.uf
"""

# Codes of raw payments unknown to the dimension.
UNKNOWN_MUNICIPALITIES_SQL = f"""
SELECT Cod_Municipio_Siafi, CAST(count(*) AS BIGINT) AS linhas, {_CENTS} AS valor,
       min(mes_competencia) AS primeiro_mes, max(mes_competencia) AS ultimo_mes
FROM ({TYPED_PAYMENTS_SQL}) p
WHERE Cod_Municipio_Siafi IS NOT NULL
  AND Cod_Municipio_Siafi NOT IN (SELECT Cod_Municipio_Siafi FROM municipalities)
GROUP BY Cod_Municipio_Siafi
"""

# Raw lines whose state differs from the dimension's.
MISMATCHED_STATES_SQL = f"""
SELECT p.Cod_Municipio_Siafi, p.uf, m.uf AS uf_dimensao, CAST(count(*) AS BIGINT) AS linhas
FROM ({TYPED_PAYMENTS_SQL}) p JOIN municipalities m USING (Cod_Municipio_Siafi)
WHERE p.uf IS DISTINCT FROM m.uf
GROUP BY ALL
"""
