"""Laws of the pairing that the faster aggregate routes rely on, checked
against the pairs themselves on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillmatch.functions.money import money_sum
from tillmatch.plans import ledger as L


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return L.read_ledger_inputs(spark, f"{data_root}/odd", check=False)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("strategy", ["amount", "sequence"])
def test_pair_counts_and_variance_follow_from_side_totals(inputs, strategy):
    pairs = L.ledger_pairs(inputs, strategy).where(F.col("store").isNotNull() & F.col("day").isNotNull())
    pos = F.col("pos_source_file").isNotNull()
    platform = F.col("platform_source_file").isNotNull()
    from_pairs = pairs.groupBy("store", "day").agg(
        money_sum(F.col("variance")).alias("variance"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count(F.when(pos & platform, 1)).cast("bigint").alias("two_sided"),
        F.count(F.when(pos & ~platform, 1)).cast("bigint").alias("pos_only"),
        F.count(F.when(~pos & platform, 1)).cast("bigint").alias("platform_only"),
    )
    assert rows(from_pairs) == rows(L.daily_pair_variance(inputs))


@pytest.mark.parametrize("strategy", ["amount", "sequence"])
def test_summary_from_pairs_equals_summary_from_totals(inputs, strategy):
    assert rows(L.ledger_summary_from_pairs(inputs, strategy)) == rows(L.ledger_summary(inputs))
