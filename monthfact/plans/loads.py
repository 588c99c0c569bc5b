"""The monthly load and the slice preparers, end to end.

`load_increment` discovers and chooses landing files, conforms raw or
pre-aggregated input per file layout, rolls raw lines of every layout up once,
stages the batch as a written table on shared storage (so a lost executor
never forces a re-read of the landing files and months are validated before
the table changes), replaces the batch's months in one clustered, compacted
dynamic-partition write, and reports control totals for the loaded months.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.functions import adjust_amount, file_month_of, file_name_of, month_start, valid_month
from monthfact.operators.conform import (
    conform_reduced,
    normalize_columns,
    project_payments,
    union_batches,
)
from monthfact.operators.layout import DEFAULT_ROWS_PER_FILE, zorder_cluster
from monthfact.operators.joins import broadcast_if_small
from monthfact.operators.release import fact_changes
from monthfact.operators.rollup import batch_from_layouts, control_totals, monthly_rollup
from monthfact.operators.table import (
    create_table,
    finish_swaps,
    last_load_sides,
    named_table_location,
    overwrite_months,
    read_fact_table,
    register_months,
    replace_months,
    replace_table,
    unfinished_loads,
    write_journal,
)
from monthfact.schema import CODE, FACT_COLUMNS, MONTH
from monthfact.sources import landing as L
from monthfact.sources.tables import fresh_location, read_table

SOURCE = "arquivo_origem"
SLICE_NAME = "{month}_fato_mensal_redz.parquet"


@dataclass
class LoadResult:
    """What a load did: months replaced, their control totals, set-aside lines, earlier unfinished loads, refused months."""

    months: list[int]
    control_totals: DataFrame | None
    quarantine: str | None = None
    unfinished_before: list[dict] = field(default_factory=list)
    refused: list[int] = field(default_factory=list)


def quarantine_months(layouts: list[DataFrame], location: str) -> list[DataFrame]:
    """Set aside lines whose month (after aliasing) is null or invalid; write them with their source file.

    Headers are normalized first. Returns the remaining lines per layout. The
    set-aside lines of each layout are appended under `location`, in their own
    columns plus `motivo`.
    """
    kept = []
    for i, df in enumerate(layouts):
        df = normalize_columns(df)
        ok = F.coalesce(valid_month(F.col(MONTH).try_cast("int")), F.lit(False))
        bad = df.where(~ok).withColumn("motivo", F.lit("mes"))
        bad.write.mode("append").parquet(f"{location}/layout={i}")
        kept.append(df.where(ok))
    return kept


def clustered_layout(rows_per_file: int):
    """Arrange a batch in files of about `rows_per_file` rows, clustered on month, municipality code and gender.

    The rows are range-partitioned on (month, Z-value of code and gender), so
    each month lands in a few large files and filters on any of the three skip most of them.
    """
    def layout(batch: DataFrame, rows: int) -> DataFrame:
        return zorder_cluster(batch, [CODE, "Genero"], n_files=max(1, math.ceil(rows / rows_per_file)))

    return layout


def months_with_bad_lines(layouts: list[DataFrame], chosen: DataFrame) -> list[int]:
    """File months of which a chosen file holds a line with a null or invalid month. Reads the months only."""
    bad = [normalize_columns(df).select(SOURCE, F.col(MONTH).try_cast("int").alias(MONTH))
           .where(~F.coalesce(valid_month(MONTH), F.lit(False))).select(SOURCE).distinct() for df in layouts]
    files = union_batches(bad).distinct().join(chosen.withColumnRenamed("path", SOURCE), SOURCE)
    return sorted(r["file_month"] for r in files.select("file_month").distinct().collect())


def load_increment(
    spark: SparkSession,
    landing: L.LandingArea,
    table_path: str,
    per_month: bool = False,
    quarantine: bool = False,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> LoadResult:
    """Monthly load of the landing area into the month-partitioned fact table.

    Files: fact files of the landing area; only pre-aggregated ones when any
    exist (`per_month=False`), or that preference applied within each file
    month (`per_month=True`). Every month in the batch is replaced whole; an empty batch changes nothing. Loading the same
    input twice gives the same table, and `undo_last_load` takes a load back.

    Lines with a null or invalid month: with `quarantine=True` they are written aside and the rest loads. Otherwise they
    fail the load before the table changes or, with `per_month=True`, refuse only the months of the files that
    hold them: none of these files load, other files' lines of these months are left out, and the table keeps them as
    they are. An earlier load that stopped half-way is finished first, whatever this load's months are.
    """
    unfinished = unfinished_loads(spark, table_path)
    finish_swaps(spark, table_path)
    files = L.discover_files(landing.manifest())
    chosen = L.prefer_reduced_per_month(files) if per_month else L.prefer_reduced(files)
    layouts = landing.lines(chosen)
    quarantine_at, refused = None, []
    if quarantine:
        quarantine_at = fresh_location(spark, "quarantine")
        layouts = quarantine_months(layouts, quarantine_at)
    elif per_month and layouts:
        refused = months_with_bad_lines(layouts, chosen)
        if refused:
            chosen = chosen.where(~F.col("file_month").isin(refused))
            layouts = landing.lines(chosen)
            if not layouts:
                return LoadResult([], None, None, unfinished, refused)
    batch = batch_from_layouts(layouts)
    if refused:
        batch = batch.where(~F.col(MONTH).isin(refused))
    months = replace_months(spark, batch, table_path, max_records_per_file=rows_per_file,
                            layout=clustered_layout(rows_per_file))
    if not months:
        return LoadResult([], None, quarantine_at, unfinished, refused)
    for run in unfinished:
        if "stage" not in run and set(run.get("months", [])) <= set(months):
            write_journal(spark, table_path, run["run"], "done", {"run": run["run"], "repaired": True})
    totals = control_totals(read_fact_table(spark, table_path), months)
    return LoadResult(months, totals, quarantine_at, unfinished, refused)


def load_and_publish_changes(
    spark: SparkSession, landing: L.LandingArea, table_path: str, changes_dir: str, **options
) -> tuple[LoadResult, str | None]:
    """The monthly load, followed by a list of the facts that it changed, for reports that refresh only those.

    Takes load_increment's options. Returns its result and the folder of the changes, None when nothing was loaded.
    """
    result = load_increment(spark, landing, table_path, **options)
    return result, publish_last_changes(spark, table_path, changes_dir) if result.months else None


def publish_last_changes(spark: SparkSession, table_path: str, changes_dir: str) -> str | None:
    """Write the facts changed by the table's last load to a new folder; returns it, None without a load.

    Only the loaded months are compared, with the rows kept when they were replaced. The folder lies under
    `carga=<number of the load>`, so that readers of `changes_dir` can ask for the loads since their last refresh.
    Publishing a load again, after a stop, adds a folder and leaves the earlier one alone.
    """
    sides = last_load_sides(spark, table_path)
    if sides is None:
        return None
    number, before, after = sides
    folder = f"{changes_dir.rstrip('/')}/carga={number}/publicacao={uuid.uuid4().hex[:12]}"
    fact_changes(before, after).write.parquet(folder)
    return folder


def repair_adjusted_totals(spark: SparkSession, table_path: str) -> LoadResult:
    """Set each row's date and adjusted total to what its month and unadjusted total imply.

    Only months with a wrong row are rewritten; rows without a valid month, all other columns and repeated rows stay as
    they are. Returns the rewritten months with their control totals.
    """
    finish_swaps(spark, table_path)
    current = read_fact_table(spark, table_path)
    right = {"Data": month_start(MONTH), "valor_total_pago_novo": adjust_amount("valor_total_pago", MONTH)}
    wrong = ~(F.col("Data").eqNullSafe(right["Data"])
              & F.col("valor_total_pago_novo").eqNullSafe(right["valor_total_pago_novo"]))
    months = sorted(r[0] for r in current.where(valid_month(MONTH) & wrong).select(MONTH).distinct().collect())
    if not months:
        return LoadResult([], None)
    overwrite_months(current.where(F.col(MONTH).isin(months)).withColumns(right), table_path,
                     layout=lambda rows: rows.hint("rebalance", MONTH))
    return LoadResult(months, control_totals(read_fact_table(spark, table_path), months))


def landing_facts(landing: L.LandingArea) -> DataFrame:
    """The fact rows of all files of a landing area, each file read by its own headers, without loading them.

    Fails when two headers of one file mean the same column.
    """
    return batch_from_layouts(landing.lines(L.discover_files(landing.manifest())))


def load_into_named_table(spark: SparkSession, landing: L.LandingArea, name: str, **options) -> LoadResult:
    """The monthly load with a catalog table as its target; the first load creates it. Takes load_increment's options."""
    result = load_increment(spark, landing, named_table_location(spark, name), **options)
    register_months(spark, name)
    return result


def ingested_landing(spark: SparkSession, base_dir: str) -> L.IngestedLanding:
    """The landing area of a folder of tables: its listing and the lines of each layout."""
    return L.IngestedLanding(
        read_table(spark, base_dir, "landing_files"),
        [
            read_table(spark, base_dir, "payments"),
            read_table(spark, base_dir, "payments_legacy"),
            read_table(spark, base_dir, "reduced_slices"),
        ],
    )


def write_slice(fact: DataFrame, out_dir: str, month: int, name: str = SLICE_NAME) -> str:
    """Write one month's fact rows as a single sorted, zstd-compressed Parquet slice; returns its path.

    The slice is a folder named after the month holding one data file. Only
    aggregated fact rows (one month, bounded by municipalities x genders) pass
    through the single writing task. Writing again replaces it.
    """
    path = f"{out_dir.rstrip('/')}/{name.format(month=month)}"
    ordered = fact.repartition(1).sortWithinPartitions(
        F.col("uf").asc_nulls_last(), F.col("nome_municipio").asc_nulls_last(), F.col("Genero").asc_nulls_last()
    )
    ordered.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def raw_file_months(files: DataFrame, folder: str = "Files/detalhado/", name_part: str = "_pagamentos") -> DataFrame:
    """Raw payment files of the detailed folder with the month in their names (files without one dropped)."""
    return (
        L.raw_candidates(files, folder, name_part)
        .select(F.col("path").alias(SOURCE), file_month_of("path").alias("slice_month"))
        .where(F.col("slice_month").isNotNull())
    )


def prepare_month(
    spark: SparkSession, manifest: DataFrame, payments: DataFrame | list[DataFrame], out_dir: str,
    month: int | None = None,
) -> tuple[int, str]:
    """Pre-aggregate one raw month, the newest unless `month` is given, into one slice; returns (month, slice path).

    `payments` holds the raw lines, as one table per file layout; each is
    conformed by its own headers before they are combined.

    The newest month is the largest six-digit month named by a raw file; the input is
    every line of the raw files naming that month, whatever the lines' own
    month (late lines keep theirs). Fails when no raw file names a month.
    """
    files = raw_file_months(manifest)
    if month is None:
        month = files.agg(F.max("slice_month")).first()[0]
    chosen = files.where(F.col("slice_month") == month).select(SOURCE)
    if month is None or chosen.isEmpty():
        raise FileNotFoundError(f"no raw payment file for month {month}" if month else
                                "no raw payment file with a month in its name")
    chosen = broadcast_if_small(chosen)
    layouts = payments if isinstance(payments, list) else [payments]
    lines = union_batches([project_payments(p.join(chosen, SOURCE, "left_semi")) for p in layouts])
    return month, write_slice(monthly_rollup(lines), out_dir, month)


def prepare_all_months(spark: SparkSession, manifest: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Backfill: one slice per raw file month, computed in one aggregation and written month by month.

    Lines are tagged with their file's month and rolled up once with the slice
    month as an extra key; the result (aggregated rows only) is staged as a
    table partitioned by slice month, from which each slice file is written.
    Returns all slices stacked with `slice_month`.
    """
    return _issue_slices(spark, raw_file_months(manifest), payments, out_dir)


def _issue_slices(spark: SparkSession, files: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Write one slice per `slice_month` of the files from their lines; returns all of them stacked."""
    tagged = payments.join(broadcast_if_small(files), SOURCE, "inner")
    parts = project_payments(tagged, keep=["slice_month"])
    rolled = monthly_rollup(parts, by=["slice_month"])
    stage = fresh_location(spark, "all_slices")
    rolled.write.mode("errorifexists").partitionBy("slice_month").parquet(stage)
    staged = spark.read.parquet(stage)
    months = sorted(r.slice_month for r in staged.select("slice_month").distinct().collect())
    for m in months:
        write_slice(staged.where(F.col("slice_month") == m).drop("slice_month"), out_dir, m)
    return staged.select("slice_month", *FACT_COLUMNS)


def reissue_months(spark: SparkSession, manifest: DataFrame, payments: DataFrame, out_dir: str,
                   months: list[int] | None = None, corrected_in: str = "Files/reenvio/",
                   mark: str = "_reenvio") -> DataFrame:
    """Issue the slices of months with corrected files again, or of the given months; other slices stay untouched.

    A corrected file takes the place of the raw file with the same name without the mark, or is added when there is none.
    """
    named = F.regexp_replace(file_name_of(SOURCE), mark + r"\.parquet$", ".parquet")
    corrected = (
        manifest.where(F.col("path").startswith(corrected_in) & F.col("path").endswith(f"{mark}.parquet"))
        .select(F.col("path").alias(SOURCE), file_month_of("path").alias("slice_month"))
        .where(F.col("slice_month").isNotNull())
    )
    originals = corrected.select(named.alias("_name"))
    kept = raw_file_months(manifest).withColumn("_name", file_name_of(SOURCE)).join(originals, "_name", "left_anti")
    files = kept.drop("_name").union(corrected)
    if months is None:
        files = files.join(corrected.select("slice_month").distinct(), "slice_month", "left_semi")
    else:
        files = files.where(F.col("slice_month").isin(months))
    return _issue_slices(spark, files.select(SOURCE, "slice_month"), payments, out_dir)


def rebuild_fact_table(
    spark: SparkSession, layouts: list[DataFrame], table_path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> None:
    """Create the table from scratch from raw lines of every layout (lines with invalid months left out).

    The rollup is staged as a written table, then swapped in partitioned by month and clustered on
    municipality code and gender; any earlier table at the location is replaced.
    """
    lines = union_batches([project_payments(df) for df in layouts]).where(valid_month(MONTH))
    replace_table(spark, monthly_rollup(lines), table_path, rows_per_file, clustered_layout(rows_per_file))


# Jobs over a folder of tables, each writing under a fresh folder of the shared root.


def newest_month_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest raw month pre-aggregated into one sorted zstd slice, read back."""
    _, path = prepare_month(
        spark, read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "payments"),
        fresh_location(spark, "slices"),
    )
    return spark.read.parquet(path)


def every_month_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """One slice per raw file month, stacked with the slice month."""
    return prepare_all_months(
        spark, read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "payments"),
        fresh_location(spark, "slices"),
    )


def reissued_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The slices of months for which corrected files arrived, stacked with the slice month."""
    return reissue_months(
        spark, read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "payments"),
        fresh_location(spark, "slices"),
    )


def rebuilt_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table rebuilt from all raw payments of both layouts, read back."""
    path = fresh_location(spark, "fact")
    rebuild_fact_table(
        spark, [read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "payments_legacy")], path
    )
    return read_fact_table(spark, path)


def created_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new month-partitioned table created from the rollup of valid-month payments, read back."""
    lines = project_payments(read_table(spark, base_dir, "payments")).where(valid_month(MONTH))
    path = fresh_location(spark, "fact")
    create_table(monthly_rollup(lines), path)
    return read_fact_table(spark, path)


def month_slice(spark: SparkSession, base_dir: str, month: int = 202611) -> DataFrame:
    """One month of uploaded slice rows written as a sorted zstd slice and read back in file order."""
    rows = conform_reduced(read_table(spark, base_dir, "reduced_slices")).where(F.col(MONTH) == month)
    path = write_slice(rows, fresh_location(spark, "slices"), month)
    return spark.read.parquet(path)


# DuckDB statements over views named after the tables.

_RAW_FILE_MONTHS = """
SELECT path AS arquivo_origem,
       TRY_CAST(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), '(\\d{6})', 1), '') AS INTEGER) AS slice_month
FROM landing_files
WHERE starts_with(path, 'Files/detalhado/') AND regexp_extract(path, '[^/]*$') LIKE '%.parquet'
  AND contains(regexp_extract(path, '[^/]*$'), '_pagamentos')
"""


def _rollup_of(lines_sql: str) -> str:
    from monthfact.plans.facts import rollup_sql

    return rollup_sql(lines_sql)


# The newest raw month's slice, in slice order.
NEWEST_MONTH_SLICE_SQL = _rollup_of(
    f"""
SELECT p.mes_competencia, p.uf, p.nome_municipio,
       TRY_CAST(trim(p.cod_municipio_siafi, ' ') AS INTEGER) AS Cod_Municipio_Siafi,
       p.nome_favorecido, p.nis_favorecido, p.valor_parcela
FROM payments p JOIN ({_RAW_FILE_MONTHS}) f USING (arquivo_origem)
WHERE f.slice_month = (SELECT max(slice_month) FROM ({_RAW_FILE_MONTHS}))
"""
) + " ORDER BY uf NULLS LAST, nome_municipio NULLS LAST, Genero NULLS LAST"

# Every raw file month's slice, stacked.
EVERY_MONTH_SLICE_SQL = f"""
WITH l AS (
  SELECT f.slice_month, p.mes_competencia AS m, p.uf, p.nome_municipio,
         TRY_CAST(trim(p.cod_municipio_siafi, ' ') AS INTEGER) AS code,
         CASE WHEN ends_with(split_part(trim(p.nome_favorecido, ' '), ' ', 1), 'A')
                OR ends_with(split_part(trim(p.nome_favorecido, ' '), ' ', 1), 'a')
              THEN 'Feminino' ELSE 'Masculino' END AS Genero,
         p.nis_favorecido, CAST(p.valor_parcela AS DECIMAL(18,6)) AS v
  FROM payments p JOIN ({_RAW_FILE_MONTHS}) f USING (arquivo_origem)
  WHERE f.slice_month IS NOT NULL
), g AS (
  SELECT slice_month, m, Genero, nome_municipio, code, uf,
         CAST(count(nis_favorecido) AS BIGINT) AS total_beneficiarios,
         CAST(round(sum(v), 2) AS DECIMAL(18,2)) AS valor_total_pago
  FROM l GROUP BY slice_month, m, Genero, nome_municipio, code, uf
)
SELECT slice_month,
       CASE WHEN m BETWEEN 100000 AND 999999 AND m % 100 BETWEEN 1 AND 12
            THEN make_date(CAST(m // 100 AS INTEGER), CAST(m % 100 AS INTEGER), 1) END AS Data,
       Genero, m AS mes_competencia, nome_municipio, code AS Cod_Municipio_Siafi, total_beneficiarios, uf,
       valor_total_pago,
       CAST(CASE WHEN m >= 202607 THEN round(valor_total_pago * 1.1504, 2) ELSE valor_total_pago END
            AS DECIMAL(18,2)) AS valor_total_pago_novo
FROM g
"""


def _valid_lines(sql: str) -> str:
    return (
        f"SELECT * FROM ({sql}) WHERE mes_competencia BETWEEN 100000 AND 999999 "
        "AND mes_competencia % 100 BETWEEN 1 AND 12"
    )


def _rebuilt_sql() -> str:
    from monthfact.plans.facts import TYPED_LEGACY_PAYMENTS_SQL, TYPED_PAYMENTS_SQL

    both = f"SELECT * FROM ({TYPED_PAYMENTS_SQL}) UNION ALL SELECT * FROM ({TYPED_LEGACY_PAYMENTS_SQL})"
    return _rollup_of(_valid_lines(both))


def _created_sql() -> str:
    from monthfact.plans.facts import TYPED_PAYMENTS_SQL

    return _rollup_of(_valid_lines(TYPED_PAYMENTS_SQL))


_CORRECTED = "starts_with(path, 'Files/reenvio/') AND ends_with(path, '_reenvio.parquet')"
_NAME = "regexp_extract({}, '[^/]*$')"

# The slices of months with corrected files, from these and the raw files that they don't replace.
REISSUED_SLICES_SQL = EVERY_MONTH_SLICE_SQL.replace(_RAW_FILE_MONTHS, f"""
WITH c AS (
  SELECT path AS arquivo_origem, replace({_NAME.format('path')}, '_reenvio.parquet', '.parquet') AS original,
         TRY_CAST(nullif(regexp_extract({_NAME.format('path')}, '(\\d{{6}})', 1), '') AS INTEGER) AS slice_month
  FROM landing_files WHERE {_CORRECTED}
)
SELECT arquivo_origem, slice_month FROM c
UNION ALL
SELECT * FROM ({_RAW_FILE_MONTHS})
WHERE slice_month IN (SELECT slice_month FROM c)
  AND {_NAME.format('arquivo_origem')} NOT IN (SELECT original FROM c WHERE slice_month IS NOT NULL)
""")

# The table rebuilt from both layouts' lines with valid months.
REBUILT_TABLE_SQL = _rebuilt_sql()

# A new table from the rollup of valid-month payments.
CREATED_TABLE_SQL = _created_sql()

# Slice rows of month 202611 in slice order.
MONTH_SLICE_SQL = """
SELECT Data, Genero, mes_competencia, nome_municipio,
       coalesce(Cod_Municipio_Siafi, codigo_municipio_siafi) AS Cod_Municipio_Siafi,
       total_beneficiarios, uf, valor_total_pago, valor_total_pago_novo
FROM reduced_slices WHERE mes_competencia = 202611
ORDER BY uf NULLS LAST, nome_municipio NULLS LAST, Genero NULLS LAST
"""
