"""The landing area: listing, choosing and dating the files a monthly load reads.

A landing manifest is a DataFrame with at least a `path` column (relative to
the landing root) and usually `length` and `modification_time`. It comes
either from listing a real folder with Spark's `binaryFile` source (paths and
sizes only; file contents are never read) or from a table that already lists
the landing area. All choices are column expressions over the manifest, so
only the chosen paths ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthfact.functions import file_month_of, file_name_of, folder_of
from monthfact.schema import EXCLUDED_PATH_TOKENS, REDUCED_MARKER

# Parquet footers read at the same time when files are grouped by layout.
FOOTERS_AT_ONCE = 16


def delivered_path(path):
    """The path a file was delivered under: for a part file inside a folder named '*.parquet', that folder."""
    return F.regexp_replace(path, r"(?i)(\.parquet)/part-[^/]*$", "$1")


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file under `root` recursively: path relative to root, length, modification time.

    Spark's `binaryFile` source lists the files in parallel; only the listing
    columns are selected, so file contents are never read. A slice that Spark wrote as a folder of part files is one
    entry.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    root_path = urlparse(root).path if "://" in root or root.startswith("file:") else root
    root_path = root_path.rstrip("/") + "/"
    start = F.instr(F.col("path"), root_path) + F.lit(len(root_path))
    return listing.groupBy(delivered_path(F.col("path").substr(start, F.lit(1 << 30))).alias("path")).agg(
        F.sum("length").alias("length"), F.max("modificationTime").alias("modification_time"))


def discover_files(manifest: DataFrame, exclude: Sequence[str] = EXCLUDED_PATH_TOKENS) -> DataFrame:
    """Fact files: paths ending in '.parquet' in any case and containing none of the excluded tokens.

    Tokens are matched on the lower-cased path relative to the landing root, in
    any folder or the file name.
    """
    low = F.lower(F.col("path"))
    keep = low.endswith(".parquet")
    for token in exclude:
        keep = keep & ~low.contains(token.lower())
    return manifest.where(keep)


def is_reduced(path_col: str = "path", marker: str = REDUCED_MARKER):
    return F.lower(F.col(path_col)).contains(marker.lower())


def prefer_reduced(files: DataFrame, marker: str = REDUCED_MARKER) -> DataFrame:
    """Only the pre-aggregated files when any path holds the marker (any case); otherwise all files."""
    flagged = files.withColumn("_reduced", is_reduced(marker=marker))
    any_reduced = flagged.select(F.max(F.col("_reduced").cast("int"))).scalar()
    return flagged.where(F.col("_reduced").cast("int") == F.coalesce(any_reduced, F.lit(0))).drop("_reduced")


def with_file_month(files: DataFrame) -> DataFrame:
    """Add `file_month`: the first six consecutive digits of the file name, unvalidated; null if none."""
    return files.withColumn("file_month", file_month_of("path"))


def prefer_reduced_per_month(files: DataFrame, marker: str = REDUCED_MARKER) -> DataFrame:
    """Month by month: a month's pre-aggregated files when it has any, else all its files.

    Files without a month in their name are dropped. The per-month preference
    is a window over the files of one month (a handful of paths).
    """
    dated = with_file_month(files).where(F.col("file_month").isNotNull())
    flagged = dated.withColumn("_reduced", is_reduced(marker=marker).cast("int"))
    month_has = F.max("_reduced").over(Window.partitionBy("file_month"))
    return flagged.withColumn("_month_has", month_has).where(F.col("_reduced") == F.col("_month_has")).drop(
        "_reduced", "_month_has"
    )


def raw_candidates(files: DataFrame, folder: str = "Files/detalhado/", name_part: str = "_pagamentos",
                   exact_suffix: bool = True) -> DataFrame:
    """Raw payment files under `folder` whose name contains `name_part` and ends in '.parquet'."""
    name = file_name_of("path")
    suffix_ok = name.endswith(".parquet") if exact_suffix else F.lower(name).endswith(".parquet")
    return files.where(F.col("path").startswith(folder) & suffix_ok & name.contains(name_part))


def latest_file(files: DataFrame, folder: str = "Files/detalhado/", name_part: str = "_pagamentos") -> DataFrame:
    """The raw file whose name is greatest in binary order (ties: greater full path), with its month.

    A single aggregate (the maximum of (name, path)) finds it without sorting.
    Raises FileNotFoundError when no file qualifies.
    """
    cands = raw_candidates(files, folder, name_part)
    best = cands.agg(F.max(F.struct(file_name_of("path").alias("n"), F.col("path").alias("p"))).alias("b"))
    chosen = best.select(F.col("b.p").alias("path")).where(F.col("path").isNotNull())
    if chosen.first() is None:
        raise FileNotFoundError(f"no raw payment file under {folder!r}")
    return chosen.select("path", file_month_of("path").alias("file_month"))


def landing_inventory(manifest: DataFrame) -> DataFrame:
    """Per folder and file month: files, bytes and newest arrival."""
    return (
        manifest.select(folder_of("path").alias("pasta"), file_month_of("path").alias("file_month"),
                        "length", "modification_time")
        .groupBy("pasta", "file_month")
        .agg(
            F.count(F.lit(1)).alias("arquivos"),
            F.sum("length").cast("long").alias("bytes"),
            F.max("modification_time").alias("ultima_chegada"),
        )
    )


class LandingArea:
    """A landing area: its file listing, and the lines of chosen files grouped by file layout.

    `lines(paths)` returns one DataFrame per file layout, each carrying the
    source path in `arquivo_origem`, so raw lines of every layout can be
    conformed separately and combined before a single rollup.
    """

    def manifest(self) -> DataFrame:
        raise NotImplementedError

    def lines(self, paths: DataFrame) -> list[DataFrame]:
        raise NotImplementedError


class IngestedLanding(LandingArea):
    """A landing area whose files were already read into tables keyed by source path.

    `listing` lists the files (path, length, modification_time); each table in
    `contents` holds the lines of one file layout with the path each line came
    from in `arquivo_origem`. The lines of the chosen paths are found by a
    semi-join, whose path side is broadcast after a size check.
    """

    def __init__(self, listing: DataFrame, contents: list[DataFrame]):
        self._listing = listing
        self.contents = contents

    def manifest(self) -> DataFrame:
        return self._listing

    def lines(self, paths: DataFrame) -> list[DataFrame]:
        from monthfact.operators.joins import broadcast_if_small

        chosen = broadcast_if_small(paths.select(F.col("path").alias("arquivo_origem")).distinct())
        return [c.join(chosen, "arquivo_origem", "left_semi") for c in self.contents]


class FolderLanding(LandingArea):
    """A landing folder read directly: files are listed with Spark and read as Parquet.

    Chosen files are grouped by their own schemas (one footer read per file, many
    at a time), so that differently spelled headers are never forced into one
    schema. Files of one layout are read together in one scan, and every line is tagged with the file it came from
    (`_metadata.file_path`, made relative to the root).
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def manifest(self) -> DataFrame:
        return list_landing(self._spark, self._root)

    def lines(self, paths: DataFrame) -> list[DataFrame]:
        files = sorted(f"{self._root}/{r.path}" for r in paths.select("path").distinct().collect())
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            schemas = list(pool.map(lambda f: self._spark.read.parquet(f).schema, files))
        layouts: dict[tuple, list[str]] = {}
        for file, schema in zip(files, schemas):
            layouts.setdefault(tuple((f.name, f.dataType.simpleString()) for f in schema.fields), []).append(file)
        root_path = urlparse(self._root).path if "://" in self._root or self._root.startswith("file:") else self._root
        prefix = root_path.rstrip("/") + "/"
        out = []
        for files in layouts.values():
            df = self._spark.read.parquet(*files)
            start = F.instr(F.col("_metadata.file_path"), prefix) + F.lit(len(prefix))
            own = delivered_path(F.col("_metadata.file_path").substr(start, F.lit(1 << 30)))
            out.append(df.withColumn("arquivo_origem", own))
        return out
