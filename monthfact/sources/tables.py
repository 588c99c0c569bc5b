"""Reading named Parquet tables from a folder, and a scratch area on shared storage."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    This is the folder named in `spark.checkpoint.dir` (or set on the
    SparkContext), else the SQL warehouse folder. On a cluster it must be storage
    that every executor reaches, so a warehouse on a local disk, Spark's default,
    is refused there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_disk = urlparse(root).scheme in ("", "file")
        if on_disk and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor reaches")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/monthfact/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: point the SparkContext at the shared folder when unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/monthfact/checkpoints")
