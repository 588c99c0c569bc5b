"""Checks on raw deliveries and on the fact table: validation counts, quarantine, repeats, lateness.

Every check is an aggregation with map-side partial aggregation or a filter,
so a hot file, municipality or a large group of identical lines is combined
inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfact.functions import exact_amount, file_month_of, month_index, parse_code, total_cents, valid_month
from monthfact.schema import GRAIN, MONTH, RAW_LINE_COLUMNS, TOTAL_TYPE

SOURCE = "arquivo_origem"


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def validate_raw_payments(raw: DataFrame) -> DataFrame:
    """Per source file: lines, and lines failing each rule (a line can fail several)."""
    code = parse_code("cod_municipio_siafi")
    name_blank = F.col("nome_favorecido").isNull() | (F.trim("nome_favorecido") == "")
    return raw.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("linhas"),
        _count_if(~F.coalesce(valid_month(MONTH), F.lit(False))).alias("mes_invalido"),
        _count_if(code.isNull()).alias("codigo_invalido"),
        _count_if(F.col("nis_favorecido").isNull()).alias("sem_nis"),
        _count_if(name_blank).alias("nome_vazio"),
        _count_if(F.col("valor_parcela").isNull()).alias("valor_nulo"),
        _count_if(F.col("valor_parcela") < 0).alias("valor_negativo"),
    )


def rejection_reason(month_col: str = MONTH, code_col: str = "cod_municipio_siafi", amount_col: str = "valor_parcela"):
    """The first rule a raw line fails: 'mes', 'municipio' or 'valor'; null when it passes all."""
    return (
        F.when(~F.coalesce(valid_month(month_col), F.lit(False)), F.lit("mes"))
        .when(parse_code(code_col).isNull(), F.lit("municipio"))
        .when(F.col(amount_col).isNull(), F.lit("valor"))
    )


def split_bad_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable lines, set-aside lines with a `motivo` column), all columns kept as given."""
    tagged = raw.withColumn("motivo", rejection_reason())
    return tagged.where(F.col("motivo").isNull()).drop("motivo"), tagged.where(F.col("motivo").isNotNull())


def duplicate_payment_lines(raw: DataFrame, line_cols=tuple(RAW_LINE_COLUMNS)) -> DataFrame:
    """Line values occurring more than once (all columns but the source file; null equals null).

    Two aggregation levels: (line, file) then line, both partially aggregated
    map-side, so a large group of copies costs one row per map task.
    """
    cols = list(line_cols)
    per_file = raw.groupBy(*cols, SOURCE).agg(F.count(F.lit(1)).alias("n"))
    per_line = per_file.groupBy(*cols).agg(
        F.sum("n").cast("long").alias("ocorrencias"), F.count(SOURCE).alias("arquivos")
    )
    return per_line.where(F.col("ocorrencias") > 1)


def resent_files(raw: DataFrame, line_cols=tuple(RAW_LINE_COLUMNS), least_share: int = 3) -> DataFrame:
    """Ordered pairs (A, B) of files where B repeats at least one line in `least_share` of A's lines.

    Lines are compared on all columns but the source file, null equal to null, and a repeated line counts as
    often as both files have it. Full-width lines are read once and travel as two 64-bit fingerprints (with the nulls'
    places, which Spark's hash leaves out) and their count per file. A line delivered in several files then adds to
    these files' pairs, so no list grows beyond the number of files.
    """
    columns = [F.col(c) for c in line_cols]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    counted = (
        raw.where(F.col(SOURCE).isNotNull())
        .select(F.xxhash64(nulls, *columns).alias("_h1"), F.xxhash64(F.lit("second"), *columns, nulls).alias("_h2"), SOURCE)
        .groupBy("_h1", "_h2", SOURCE)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sizes = counted.groupBy(SOURCE).agg(F.sum("n").alias("linhas"))
    spread = counted.groupBy("_h1", "_h2").agg(F.collect_list(F.struct(SOURCE, "n")).alias("_files")).where(
        F.size("_files") > 1)
    pairs = (
        spread.select(F.explode("_files").alias("a"), "_files").select("a", F.explode("_files").alias("b"))
        .where(F.col("a")[SOURCE] != F.col("b")[SOURCE])
        .groupBy(F.col("a")[SOURCE].alias("arquivo_a"), F.col("b")[SOURCE].alias("arquivo_b"))
        .agg(F.sum(F.least("a.n", "b.n")).alias("linhas_comuns"))
    )
    return (
        pairs.join(sizes.toDF("arquivo_a", "linhas_a"), "arquivo_a").join(sizes.toDF("arquivo_b", "linhas_b"), "arquivo_b")
        .where(F.col("linhas_comuns") * least_share >= F.col("linhas_a"))
        .select("arquivo_a", "arquivo_b", "linhas_a", "linhas_b", "linhas_comuns")
    )


def totals_as_known(raw: DataFrame) -> DataFrame:
    """Per paid month and month of the files that brought its lines: lines and amount, new and so far.

    `fracao` is the share of all the paid month's lines that had arrived by then. Files without a month in their name
    and lines without a valid month are left out.
    """
    arrived = (
        raw.where(valid_month(MONTH)).groupBy(MONTH, file_month_of(SOURCE).alias("mes_arquivo"))
        .agg(F.count(F.lit(1)).alias("linhas"), F.sum(exact_amount("valor_parcela")).alias("_sum"))
        .where(F.col("mes_arquivo").isNotNull())
    )
    month = Window.partitionBy(MONTH)
    so_far = month.orderBy("mes_arquivo")
    return arrived.select(
        MONTH, "mes_arquivo", "linhas", total_cents("_sum").alias("valor"),
        F.sum("linhas").over(so_far).alias("linhas_acumuladas"),
        total_cents(F.sum("_sum").over(so_far)).alias("valor_acumulado"),
        (F.sum("linhas").over(so_far) / F.sum("linhas").over(month)).alias("fracao"),
    )


def late_lines(raw: DataFrame) -> DataFrame:
    """Per source file and paid month: lines paid in a month before the month in the file's name."""
    file_month = file_month_of(SOURCE)
    late = raw.withColumn("mes_arquivo", file_month).where(
        F.col(MONTH).isNotNull() & F.col("mes_arquivo").isNotNull() & (F.col(MONTH) < F.col("mes_arquivo"))
    )
    return late.groupBy(SOURCE, MONTH, "mes_arquivo").agg(
        F.count(F.lit(1)).alias("linhas"), total_cents(F.sum(exact_amount("valor_parcela"))).alias("valor")
    )


def retroactive_payments(raw: DataFrame) -> DataFrame:
    """Per paid month and months of delay: lines paid for an earlier reference month."""
    ok = valid_month(MONTH) & valid_month("mes_referencia") & (F.col("mes_referencia") < F.col(MONTH))
    retro = raw.where(ok).withColumn(
        "atraso", (month_index(MONTH) - month_index("mes_referencia")).cast("int")
    )
    return retro.groupBy(MONTH, "atraso").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("nis_favorecido").alias("pessoas"),
        total_cents(F.sum(exact_amount("valor_parcela"))).alias("valor"),
    )


def name_quality_report(raw: DataFrame) -> DataFrame:
    """Per paid month: lines and name defects (missing, blank, padded, non-ASCII, odd spaces, lower case)."""
    n = F.col("nome_favorecido")
    return raw.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("linhas"),
        _count_if(n.isNull()).alias("nulo"),
        _count_if(F.trim(n) == "").alias("vazio"),
        _count_if(n != F.trim(n)).alias("espacos_borda"),
        _count_if(n.rlike("[^\\x00-\\x7F]")).alias("nao_ascii"),
        _count_if(n.contains("\t") | n.contains(" ")).alias("espaco_especial"),
        _count_if(n.rlike("[a-z]")).alias("minusculas"),
    )


def grain_violations(fact: DataFrame) -> DataFrame:
    """Grain keys held by more than one fact row, with the row count and whether all rows are identical."""
    cols = fact.columns
    per_row = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*GRAIN).agg(
        F.sum("n").cast("long").alias("linhas"), F.count(F.lit(1)).alias("_variants")
    )
    return per_key.where(F.col("linhas") > 1).select(
        *GRAIN, "linhas", (F.col("_variants") == 1).alias("identicas")
    )


def months_with_repeats(fact: DataFrame) -> DataFrame:
    """Months holding at least one row that occurs more than once."""
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.where(F.col("n") > 1).select(MONTH).distinct()


def reconcile_slices_with_raw(slices: DataFrame, rolled: DataFrame) -> DataFrame:
    """Full outer comparison per key of slice figures and raw-rollup figures for months in both."""
    key = ["Genero", MONTH, "nome_municipio", "Cod_Municipio_Siafi", "uf"]
    both = slices.select(MONTH).distinct().join(rolled.select(MONTH).distinct(), MONTH)
    s = slices.join(both, MONTH, "left_semi").groupBy(*key).agg(
        F.sum("total_beneficiarios").cast("long").alias("beneficiarios_fatia"),
        F.sum("valor_total_pago").cast(TOTAL_TYPE).alias("valor_fatia"),
    )
    r = rolled.join(both, MONTH, "left_semi").groupBy(*key).agg(
        F.sum("total_beneficiarios").cast("long").alias("beneficiarios_bruto"),
        F.sum("valor_total_pago").cast(TOTAL_TYPE).alias("valor_bruto"),
    )
    r = r.select(*[F.col(c).alias("_r_" + c) for c in key], "beneficiarios_bruto", "valor_bruto")
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).eqNullSafe(F.col("_r_" + c))
    joined = s.join(r, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(c), F.col("_r_" + c)).alias(c) for c in key],
        "beneficiarios_fatia",
        "beneficiarios_bruto",
        "valor_fatia",
        "valor_bruto",
    )
