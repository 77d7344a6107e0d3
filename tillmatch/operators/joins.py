"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped to every executor. A store directory or a
# per-file summary is far below this; beyond it the join falls back to a
# shuffle, which adaptive execution can still split when a key is skewed.
BROADCAST_ROW_LIMIT = 500_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` holds at most ``limit`` rows; reads no more than limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven within ``limit``."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df
