"""Contiguous shards of nearly equal bytes from global prefix sums.

Documents are put in order of their ids. Every partition of that order adds up
its own sizes; the totals of the partitions, one row each, give every partition
the bytes and rows before it, so each document knows its place in the whole
corpus without a global sort in one task. Cuts at equal byte targets then make
the shards: a shard misses its target by less than the largest document.

A null text has no bytes. Null ids come first; documents with equal ids are
ordered by text checksum and size. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.tables import stored


def _running(batches):
    """Add the partition's number and the bytes and rows before each document in it."""
    piece = TaskContext.get().partitionId()
    n_bytes = n_rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column("size").to_numpy()
        ends = n_bytes + np.cumsum(sizes)
        rows = n_rows + np.arange(len(sizes))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), piece, np.int32)), pa.array(ends - sizes), pa.array(rows)],
            names=[*batch.schema.names, "_piece", "_bytes", "_rows"])
        n_bytes, n_rows = int(ends[-1]), n_rows + len(sizes)


def byte_shards(docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, `size` (UTF-8 bytes plus one), `text_crc32`, `shard` and gapless `slot` within it."""
    spark = docs.sparkSession
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = F.coalesce(F.col(text), F.lit(""))
    sized = (docs.select(doc_id, (F.octet_length(content) + 1).cast("long").alias("size"),
                         F.crc32(content.cast("binary")).alias("text_crc32"))
             .repartitionByRange(pieces, doc_id, "text_crc32", "size")
             .sortWithinPartitions(doc_id, "text_crc32", "size"))
    kind = docs.schema[doc_id].dataType.simpleString()
    placed = stored(sized.mapInArrow(
        _running, f"`{doc_id}` {kind}, size bigint, text_crc32 bigint, _piece int, _bytes bigint, _rows bigint"),
        "shard-places")

    # One row per partition of the order: small enough for the driver at any corpus size.
    totals = sorted(placed.groupBy("_piece").agg(F.sum("size"), F.count(F.lit(1))).collect())
    before, n_bytes, n_rows = [], 0, 0
    for piece, size, count in totals:
        before.append((piece, n_bytes, n_rows))
        n_bytes, n_rows = n_bytes + size, n_rows + count
    offsets = spark.createDataFrame(before, "_piece int, _bytes_before bigint, _rows_before bigint")
    middle = 2 * (F.col("_bytes") + F.col("_bytes_before")) + F.col("size")
    cut = placed.join(F.broadcast(offsets), "_piece").select(
        doc_id, "size", "text_crc32", (F.col("_rows") + F.col("_rows_before")).alias("_row"),
        F.floor(middle / F.lit(2 * max(n_bytes, 1)) * n_shards).cast("int").alias("shard"))
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(
        doc_id, "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write whole documents as Parquet in one folder per shard, for shards by distinct ids."""
    docs.join(shards.select(doc_id, "shard"), doc_id).write.partitionBy("shard").parquet(path)
