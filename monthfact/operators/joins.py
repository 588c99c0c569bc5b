"""Joins against dimension tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A dimension with at most this many rows is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `dim` for broadcast when its row count is at most `max_rows`.

    The count is one cheap job over the dimension (Parquet answers it from file
    footers). A larger dimension is returned unmarked and the join falls back to
    a shuffle (sort-merge) join, so memory never depends on an unchecked size.
    """
    from pyspark.sql import functions as F

    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
