"""Ranking within groups and ordinal pairing."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillmatch.operators.pairing import Side, amount_order, pair_ranked, pair_sides, rank_side, sequence_order
from tillmatch.operators.ranking import rank_within


def orders(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        store = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        amount = None if i % 17 == 0 else Decimal(rnd.choice(["7.25", "3.10", "12.00", "0.00", "-1.50"]))
        rows.append((store, "2025-01-01", amount, f"f{rnd.randint(0, 3)}", rnd.randint(1, 40)))
    # exact copies of one line, several times over
    rows += [("hot", "2025-01-01", Decimal("7.25"), "f9", 1)] * 25
    return spark.createDataFrame(rows, "store string, day string, amount decimal(18,2), source_file string, row_no bigint")


def ranks_by_line(df):
    """Multiset of (store, day, amount, source_file, row_no, rank)."""
    return Counter(tuple(r) for r in df.select("store", "day", "amount", "source_file", "row_no", "rank").collect())


def row_numbers(df, order):
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("store", "day").orderBy(*order.columns)))


def test_ranks_equal_row_numbers(spark):
    df = orders(spark)
    assert ranks_by_line(rank_within(df, ["store", "day"], amount_order())) == ranks_by_line(row_numbers(df, amount_order()))


@pytest.mark.parametrize("order", [amount_order, sequence_order])
def test_a_very_large_store_day_keeps_every_row_and_rank(spark, order):
    n = 400_000
    scattered = F.pmod(F.xxhash64("id"), F.lit(n))
    df = spark.range(0, n, 1, 12).select(
        F.lit("s").alias("store"), F.lit("d").alias("day"),
        F.when(scattered % 97 > 0, (scattered % 5000) / 100).cast("decimal(18,2)").alias("amount"),
        F.when(scattered % 89 > 0, scattered.cast("string")).alias("order_id"),
        F.timestamp_seconds(scattered).cast("timestamp_ntz").alias("ts"),
        F.concat(F.lit("f"), F.col("id") % 3).alias("source_file"), F.col("id").alias("row_no"), F.lit("more").alias("comments"),
    )
    got = rank_within(df, ["store", "day"], order()).select("row_no", "rank")
    want = row_numbers(df, order()).select("row_no", F.col("rank").cast("bigint"))
    assert got.count() == n
    assert got.exceptAll(want).isEmpty()


def test_undated_rows_get_the_default_rank_and_never_pair(spark):
    pos = spark.createDataFrame(
        [("s", "d1", Decimal("5.00"), "p", 1), ("s", None, Decimal("4.00"), "p", 2), ("s", None, Decimal("3.00"), "p", 3)],
        "store string, day string, amount decimal(18,2), source_file string, row_no bigint",
    )
    plat = spark.createDataFrame(
        [("s", "d1", Decimal("5.00"), "q", 1), ("s", "d1", Decimal("2.00"), "q", 2), ("s", None, Decimal("4.00"), "q", 3)],
        "store string, day string, amount decimal(18,2), source_file string, row_no bigint",
    )
    left = rank_side(pos, amount_order(), "rank", 0).renamed(
        {"store": "p_store", "day": "p_day", "rank": "p_rank", "amount": "p_amount"})
    right = rank_side(plat, amount_order(), "rank", 0).renamed(
        {"store": "f_store", "day": "f_day", "rank": "f_rank", "amount": "f_amount"})
    pairs = pair_ranked(left, right, ["p_store", "p_day", "p_rank"], ["f_store", "f_day", "f_rank"]).collect()
    both = [p for p in pairs if p.p_amount is not None and p.f_amount is not None]
    assert len(pairs) == 5
    assert [(p.p_day, p.p_rank, p.f_rank) for p in both] == [("d1", 1, 1)]
    assert sorted(p.p_rank for p in pairs if p.p_day is None and p.p_amount is not None) == [0, 0]


def test_sequence_order_compares_numbers_not_text(spark):
    df = spark.createDataFrame(
        [("s", "d", "10", None, "f", 1), ("s", "d", "9", None, "f", 2), ("s", "d", None, None, "f", 3)],
        "store string, day string, order_id string, ts timestamp_ntz, source_file string, row_no bigint",
    )
    got = rank_within(df, ["store", "day"], sequence_order(), "rank").orderBy("rank").select("order_id").collect()
    assert [r.order_id for r in got] == ["9", "10", None]


@pytest.mark.parametrize("store_day_rows", [100, 10**6])
def test_pairs_are_the_same_however_large_a_store_day_is(spark, store_day_rows):
    names = lambda side: {column: f"{side}_{column}" for column in ("store", "day", "amount", "source_file", "row_no")}
    df = orders(spark)
    other = orders(spark, 450, seed=8).withColumn("day", F.when(F.col("row_no") % 9 > 0, F.col("day")))
    pairs = pair_sides(Side(df, names("a"), "a_rank"), Side(other, names("b"), "b_rank"), amount_order(), 0, 10**7, store_day_rows)
    dated = other.where("day is not null")
    left, right = row_numbers(df, amount_order()), row_numbers(dated, amount_order())
    paired = lambda column: Counter(tuple(r) for r in column.collect())
    rank = F.coalesce("a_rank", "b_rank")
    want = left.withColumnsRenamed({c: f"a_{c}" for c in left.columns}).join(
        right.withColumnsRenamed({c: f"b_{c}" for c in right.columns}),
        (F.col("a_store") == F.col("b_store")) & (F.col("a_day") == F.col("b_day")) & (F.col("a_rank") == F.col("b_rank")), "full")
    columns = ["a_store", "a_amount", "a_source_file", "a_row_no", "b_store", "b_amount", "b_source_file", "b_row_no", rank]
    assert paired(pairs.where(rank > 0).select(*columns)) == paired(want.select(*columns))
    assert pairs.where(rank == 0).count() == other.where("day is null").count()
