"""Ordinal pairing: the n-th order of one system beside the n-th of the other.

The two systems share no reliable order id, so each side is numbered within its
(store, day) and equal positions are paired. Leftovers of the longer side stay
one-sided. Both sides are stacked and shuffled once by (store, day); numbering and
pairing then happen in place.

A store-day too large for one task goes another way: its rows are numbered in
blocks and joined on (store, day, position), which is unique per side, so they
spread evenly. Rows without a day are never paired: they are set aside first (a
null key would gather them in one task) and added back as one-sided rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmatch.operators.ranking import RowOrder, rank_within


# Order numbers that share a block of a store-day.
NUMBERS_PER_BLOCK = 10_000
# Rows of a store-day, both sides together, that one task sorts.
STORE_DAY_ROWS = 1_000_000
KEYS = ("store", "day")


def amount_order(amount: str = "amount") -> RowOrder:
    """Largest amount first, missing amounts last, ties in file order."""
    value, file = F.col(amount), F.col("source_file")
    return RowOrder(
        [value, file, F.col("row_no")],
        [Column.desc_nulls_last, Column.asc_nulls_last, Column.asc_nulls_last],
        F.struct(value.isNull().alias("a"), (-value).alias("b"), file.isNull().alias("c"), file.alias("d")),
    )


def sequence_order(number: str = "order_id", ts: str = "ts") -> RowOrder:
    """Ascending order number compared as a number, then time, then file order."""
    value, time = F.col(number).try_cast("decimal(38,0)"), F.col(ts)
    # Rows without a number are cut by the minute instead.
    minute = F.when(value.isNull(), F.date_trunc("minute", time))
    return RowOrder(
        [value, time, F.col("source_file"), F.col("row_no")],
        [Column.asc_nulls_last] * 4,
        F.struct(
            value.isNull().alias("a"), F.floor(value / NUMBERS_PER_BLOCK).alias("b"), minute.isNull().alias("c"), minute.alias("d")
        ),
    )


def time_order(ts: str = "ts") -> RowOrder:
    """Ascending time, ties in file order; rows need a time."""
    return RowOrder([F.col(ts), F.col("source_file"), F.col("row_no")], [Column.asc_nulls_last] * 3, F.date_trunc("minute", F.col(ts)))


def prefixed(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Select and rename a side's columns in one projection."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()])


@dataclass(frozen=True)
class RankedSide:
    """One side of a pairing: ``dated`` rows numbered within their group, and
    ``undated`` rows (a group key missing) carrying the default rank. The two
    stay apart until the pairs are assembled, so the ranking and the join
    each run once over the dated rows and never see the undated ones."""

    dated: DataFrame
    undated: DataFrame

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> RankedSide:
        return RankedSide(step(self.dated), step(self.undated))

    def renamed(self, renames: dict[str, str]) -> RankedSide:
        return self.transform(lambda df: prefixed(df, renames))

    def rows(self) -> DataFrame:
        return self.dated.unionByName(self.undated)


def rank_side(
    df: DataFrame,
    order: RowOrder,
    rank_col: str,
    undated_rank: int | None,
    keys: Sequence[str] = ("store", "day"),
) -> RankedSide:
    """Number the rows of ``df`` 1..n within each group of ``keys`` in
    ``order``; rows with a missing key get ``undated_rank`` (0 or null)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    ranked = rank_within(df.where(present), list(keys), order, rank_col)
    rest = df.where(~present).withColumn(rank_col, F.lit(undated_rank).cast("bigint"))
    return RankedSide(ranked, rest)


def pair_ranked(
    left: RankedSide,
    right: RankedSide,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
) -> DataFrame:
    """Full outer join of the dated rows of two ranked sides on (store, day,
    rank); the undated rows of both sides are added as one-sided rows."""
    on = [left.dated[a] == right.dated[b] for a, b in zip(left_keys, right_keys)]
    paired = left.dated.join(right.dated, on, "full")
    return paired.unionByName(left.undated, allowMissingColumns=True).unionByName(
        right.undated, allowMissingColumns=True
    )


@dataclass(frozen=True)
class Side:
    """One side of a pairing. ``names`` says which columns go into the pairs and
    what they are called there; ``rank`` names this side's position."""

    rows: DataFrame
    names: dict[str, str]
    rank: str

    def paired_names(self) -> dict[str, str]:
        return {**self.names, "rank": self.rank}


def _has_keys() -> Column:
    return F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()


def _paired_in_place(left: Side, right: Side, order: RowOrder) -> DataFrame:
    """Pairs of dated rows, each store-day in one task."""

    def stacked(side: Side, own: str) -> DataFrame:
        return side.rows.select(*KEYS, *[c.alias(f"_order{i}") for i, c in enumerate(order.values)], F.lit(own).alias("_side"), F.struct(*side.names).alias(own))

    both = stacked(left, "_left").unionByName(stacked(right, "_right"), allowMissingColumns=True).repartition(*KEYS)
    place = Window.partitionBy(*KEYS, "_side").orderBy(*[sort(F.col(f"_order{i}")) for i, sort in enumerate(order.sorts)])
    ranked = both.withColumn("_rank", F.row_number().over(place).cast("bigint"))
    pairs = ranked.groupBy(*KEYS, "_rank").agg(F.first("_left", ignorenulls=True).alias("_left"), F.first("_right", ignorenulls=True).alias("_right"))

    def columns(side: Side, own: str) -> list[Column]:
        present = F.when(F.col(own).isNotNull(), F.col("_rank"))
        return [F.col(own)[name].alias(alias) for name, alias in side.names.items()] + [present.alias(side.rank)]

    return pairs.select(*columns(left, "_left"), *columns(right, "_right"))


def pair_sides(left: Side, right: Side, order: RowOrder, undated_rank: int | None, most_rows: int, store_day_rows: int = STORE_DAY_ROWS) -> DataFrame:
    """The n-th row of each side of a store-day beside each other, in the sides' new names.

    Rows without a store or day are never paired and get ``undated_rank``. Store-days
    are looked at for size only if both sides may have more than ``store_day_rows``
    rows, by ``most_rows``.
    """
    dated = [replace(side, rows=side.rows.where(_has_keys())) for side in (left, right)]
    parts = []
    if most_rows > store_day_rows:
        days = dated[0].rows.select(*KEYS).unionByName(dated[1].rows.select(*KEYS)).groupBy(*KEYS).count()
        large = days.where(F.col("count") > store_day_rows).select(*KEYS)
        if not large.isEmpty():
            ranked = [prefixed(rank_within(side.rows.join(large, [*KEYS], "left_semi"), KEYS, order), side.paired_names()) for side in dated]
            on = [ranked[0][dated[0].paired_names()[key]] == ranked[1][dated[1].paired_names()[key]] for key in (*KEYS, "rank")]
            parts.append(ranked[0].join(ranked[1], on, "full"))
            dated = [replace(side, rows=side.rows.join(large, [*KEYS], "left_anti")) for side in dated]
    pairs = _paired_in_place(*dated, order)
    for part in parts:
        pairs = pairs.unionByName(part)
    for side in (left, right):
        undated = side.rows.where(~_has_keys()).withColumn("rank", F.lit(undated_rank).cast("bigint"))
        pairs = pairs.unionByName(prefixed(undated, side.paired_names()), allowMissingColumns=True)
    return pairs
