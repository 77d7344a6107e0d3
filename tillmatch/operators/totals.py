"""Daily totals per store-day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.functions.money import money_sum


def daily_totals(
    df: DataFrame,
    total_col: str,
    count_col: str,
    keys: Sequence[str] = ("store", "day"),
    amount: str = "amount",
) -> DataFrame:
    """One row per store-day with a known day: the money sum (nulls add
    nothing, all-null gives 0.00) and the row count, repeats included.
    Aggregated partially before the shuffle, so a busy store-day costs no more
    than a quiet one."""
    keyed = df.where(F.col("day").isNotNull())
    return keyed.groupBy(*keys).agg(
        money_sum(F.col(amount)).alias(total_col), F.count(F.lit(1)).cast("bigint").alias(count_col)
    )
