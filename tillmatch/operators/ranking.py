"""Position of each row within its group, for groups of any size.

Sorting a whole group in one task would stall on a store-day that holds a large
share of all orders. Each group is therefore cut into blocks by values in its
rows that sort as the rows do. Rows are numbered within their block, and the
rows in the group's earlier blocks are added. Those are counted before the
shuffle, so only one number per block meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowOrder:
    """``values`` sort the rows of a group, each in the way ``sorts`` says. ``block``
    is a value, never null, that rises along that order and is shared by rows next
    to each other."""

    values: Sequence[Column]
    sorts: Sequence[Callable[[Column], Column]]
    block: Column

    @property
    def columns(self) -> list[Column]:
        return [sort(value) for value, sort in zip(self.values, self.sorts)]


def rank_within(df: DataFrame, keys: Sequence[str], order: RowOrder, rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1..n within each group of ``keys`` in ``order``.

    ``keys`` must be non-null (callers set undated rows aside first). Rows that
    tie on every sort column take their places in any order.
    """
    keys = list(keys)
    tagged = df.withColumn("_block", order.block)
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tagged.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = blocks.select(*keys, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = tagged.withColumn("_place", F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order.columns)))
    placed = numbered.join(offsets, [*keys, "_block"])
    return placed.select(*df.columns, (F.col("_before") + F.col("_place")).cast("bigint").alias(rank_col))
