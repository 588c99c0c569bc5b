"""Intermediate tables of the corpus operators, written to the cluster's shared folder."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfact.sources.tables import fresh_location, read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Later steps start from the files: a lost executor recomputes none of the
    earlier work, and the planner knows the table's true size when it decides
    whether a join side is small enough to broadcast.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """Documents kept out of all training: crc32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that their Python workers can import it."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp()) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in package.rglob("*.py"):
            z.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(application)


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table `<base_dir>/<name>.parquet`, with the executors ready for this package's text functions."""
    ship_code(spark)
    return read_table(spark, base_dir, name)
