"""Column names, types and business constants of the monthly fact table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

MONTH = "mes_competencia"
CODE = "Cod_Municipio_Siafi"

# The fact table's nine columns in canonical order, with their types.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("Data", T.DateType()),
        T.StructField("Genero", T.StringType()),
        T.StructField("mes_competencia", T.IntegerType()),
        T.StructField("nome_municipio", T.StringType()),
        T.StructField("Cod_Municipio_Siafi", T.IntegerType()),
        T.StructField("total_beneficiarios", T.LongType()),
        T.StructField("uf", T.StringType()),
        T.StructField("valor_total_pago", T.DecimalType(18, 2)),
        T.StructField("valor_total_pago_novo", T.DecimalType(18, 2)),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The grain of the fact table: one row per month, municipality, state and gender.
GRAIN = ["Data", "Genero", "mes_competencia", "nome_municipio", "Cod_Municipio_Siafi", "uf"]

# Typed raw payment lines, the rollup's input.
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("mes_competencia", T.IntegerType()),
        T.StructField("uf", T.StringType()),
        T.StructField("nome_municipio", T.StringType()),
        T.StructField("Cod_Municipio_Siafi", T.IntegerType()),
        T.StructField("nome_favorecido", T.StringType()),
        T.StructField("nis_favorecido", T.StringType()),
        T.StructField("valor_parcela", T.DoubleType()),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]

# Columns of a raw payment line as delivered in the current file layout.
RAW_LINE_COLUMNS = [
    "mes_competencia",
    "mes_referencia",
    "uf",
    "cod_municipio_siafi",
    "nome_municipio",
    "cpf_favorecido",
    "nis_favorecido",
    "nome_favorecido",
    "valor_parcela",
]

# The dated uplift: from this month on (inclusive) totals are multiplied by the factor.
UPLIFT_SINCE = 202607
UPLIFT_FACTOR = Decimal("1.1504")

# Header aliases: older spelling -> current spelling, applied only when the current one is absent.
HEADER_ALIASES = {
    "codigo_municipio_siafi": "cod_municipio_siafi",
    "mes_referencia": "mes_competencia",
}

# Path fragments (lower case) that mark dimension, population, unified,
# transaction-log and checkpoint files in the landing area.
EXCLUDED_PATH_TOKENS = ("dimens", "dim_", "populacao", "unificado", "_delta_log", ".checkpoint")

# Marker of pre-aggregated ("reduced") files in a landing path, matched in any case.
REDUCED_MARKER = "redz"

# Exact money arithmetic: amounts are taken to 6 decimals, summed, and rounded once to cents.
AMOUNT_TYPE = T.DecimalType(18, 6)
MONEY_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(28, 2)
