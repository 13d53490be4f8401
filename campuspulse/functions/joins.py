"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size of a side that may be copied to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (after pruning and filters), if known."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is under ``limit_bytes``.

    Dimension tables (rooms, buildings, terms, holidays) grow slowly, but
    nothing guarantees it; beyond the limit the join stays a shuffled
    sort-merge join, which adaptive execution can still split when a key is
    skewed.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df
