"""Jobs over the landing listing: which files are facts, which to load, their months.

`landing_files` lists the landing area (path relative to the root, length,
modification time); `list_landing` builds the same listing from a real folder.
Each SQL constant states the same result for DuckDB; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthfact.sources import landing as L
from monthfact.sources.tables import read_table


def _manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_files")


def fact_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths and sizes of the fact files in the landing area."""
    return L.discover_files(_manifest(spark, base_dir)).select("path", "length")


def chosen_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files a load reads: only pre-aggregated ones when any exist."""
    return L.prefer_reduced(L.discover_files(_manifest(spark, base_dir))).select("path")


def chosen_files_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files a load reads, preferring pre-aggregated files within each month."""
    return L.prefer_reduced_per_month(L.discover_files(_manifest(spark, base_dir))).select("path", "file_month")


def file_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed file with the month in its name."""
    return L.with_file_month(_manifest(spark, base_dir)).select("file_id", "path", "file_month")


def newest_raw_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest raw payment file of the detailed folder and its month."""
    return L.latest_file(_manifest(spark, base_dir))


def inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and newest arrival per folder and file month."""
    return L.landing_inventory(_manifest(spark, base_dir))


# DuckDB statements over the `landing_files` view.

_KEEP = """
lower(path) LIKE '%.parquet'
AND NOT contains(lower(path), 'dimens') AND NOT contains(lower(path), 'dim_')
AND NOT contains(lower(path), 'populacao') AND NOT contains(lower(path), 'unificado')
AND NOT contains(lower(path), '_delta_log') AND NOT contains(lower(path), '.checkpoint')
"""
_MONTH = "TRY_CAST(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), '(\\d{6})', 1), '') AS INTEGER)"

# Fact files of the landing area.
FACT_FILES_SQL = f"SELECT path, length FROM landing_files WHERE {_KEEP}"

# Files to load: only pre-aggregated ones when any exist.
CHOSEN_FILES_SQL = f"""
WITH k AS (SELECT path, contains(lower(path), 'redz') AS r FROM landing_files WHERE {_KEEP})
SELECT path FROM k WHERE r = (SELECT coalesce(bool_or(r), false) FROM k)
"""

# Files to load, preferring pre-aggregated files month by month.
CHOSEN_FILES_PER_MONTH_SQL = f"""
WITH k AS (
  SELECT path, {_MONTH} AS file_month, contains(lower(path), 'redz') AS r
  FROM landing_files WHERE {_KEEP}
)
SELECT path, file_month FROM (SELECT *, bool_or(r) OVER (PARTITION BY file_month) AS any_r FROM k)
WHERE file_month IS NOT NULL AND r = any_r
"""

# Each file with the month in its name.
FILE_MONTHS_SQL = f"SELECT file_id, path, {_MONTH} AS file_month FROM landing_files"

# The newest raw payment file.
NEWEST_RAW_FILE_SQL = f"""
SELECT path, {_MONTH} AS file_month FROM landing_files
WHERE starts_with(path, 'Files/detalhado/') AND regexp_extract(path, '[^/]*$') LIKE '%.parquet'
  AND contains(regexp_extract(path, '[^/]*$'), '_pagamentos')
ORDER BY regexp_extract(path, '[^/]*$') DESC, path DESC LIMIT 1
"""

# Files, bytes and newest arrival per folder and file month.
INVENTORY_SQL = f"""
SELECT CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS pasta,
       {_MONTH} AS file_month, CAST(count(*) AS BIGINT) AS arquivos, CAST(sum(length) AS BIGINT) AS bytes,
       max(modification_time) AS ultima_chegada
FROM landing_files GROUP BY ALL
"""
