"""Small dimension tables and the size check that decides whether they may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a dimension shipped whole to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own size estimate of a DataFrame's optimized plan (from file sizes; no job runs).

    For a filtered or projected scan the estimate is an upper bound, so a
    check against it never admits a side larger than the bound.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged.

    Beyond the bound the join falls back to whatever the planner picks (a
    shuffled hash or sort-merge join, with adaptive skew handling).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
