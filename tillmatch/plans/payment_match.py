"""Platform payments matched to the orders they paid for, by amount and time.

The till's payment lines carry no id of the platform, and pairing by rank shifts
every later pair of a day when one payment is missing. Here a payment may only
meet an order of its store from the quarter of an hour before, at about its price.
The closest pairs are taken first.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmatch.functions.money import HIGH_TOLERANCE, LOW_TOLERANCE, MONEY, pair_variance
from tillmatch.operators.footers import drop_file_footers
from tillmatch.plans.tender import TenderInputs, active_export_orders, platform_tenders
from tillmatch.session import fresh_dir

c = F.col

MOST_MINUTES = 15
# Width of the price ranges that possible pairs are found by: most orders then fit in one.
PRICE_RANGE = 4
SIDE_COLUMNS = ["store", "day", "ts", "order_id", "amount"]


def _side(df: DataFrame, key: str, folder: str) -> DataFrame:
    """One side with each line once, however often its file was loaded, written to ``folder``.

    Lines are numbered in the order of their files and line numbers, so that a short
    number stands for both wherever pairs are compared and shuffled.
    """
    place = ["source_file", "row_no"]
    lines = df.repartitionByRange(*place).groupBy(*place).agg(F.collect_set(F.struct(*SIDE_COLUMNS)).alias("line"))
    numbered = lines.sortWithinPartitions(*place).select(F.monotonically_increasing_id().alias(key), "line")
    numbered.select(key, F.inline("line")).write.parquet(f"{folder}/{key}")
    return df.sparkSession.read.parquet(f"{folder}/{key}")


def _slot(ts: F.Column) -> F.Column:
    """Number of the hour, free of time zones."""
    return F.datediff(ts, F.lit("1970-01-01")) * 24 + F.hour(ts)


def possible_pairs(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs that fit by store, time and amount, with their ``priority``.

    They are found by equal hours and price ranges, so a busy store
    spreads over many keys.
    """
    low, high = (F.lit(t).cast(MONEY) for t in (LOW_TOLERANCE, HIGH_TOLERANCE))
    price_range = lambda amount: F.floor(amount / PRICE_RANGE).cast("bigint")
    paid = payments.select(
        "payment", "store", c("ts").alias("pos_ts"), c("amount").alias("pos_amount"),
        _slot(c("ts")).alias("slot"), price_range(c("amount")).alias("range"),
    )
    longest_wait = F.expr(f"INTERVAL '{MOST_MINUTES}' MINUTE")
    slots = F.array_distinct(F.array(_slot(c("ts")), _slot(c("ts") + longest_wait)))
    ranges = F.sequence(price_range(c("amount") + low), price_range(c("amount") + high))
    sold = orders.select(
        "order", "store", c("order_id").alias("platform_order_id"), c("ts").alias("platform_ts"), c("amount").alias("platform_amount"),
        F.explode(slots).alias("slot"), ranges.alias("ranges"),
    ).withColumn("range", F.explode("ranges")).drop("ranges")
    gap, wait = c("pos_amount") - c("platform_amount"), c("pos_ts") - c("platform_ts")
    in_time = wait.between(F.expr("INTERVAL '0' MINUTE"), longest_wait)
    return paid.join(sold, ["store", "slot", "range"]).where(in_time & gap.between(low, high)).select(
        "payment", "order", "platform_order_id", "platform_ts", "platform_amount",
        F.struct(F.abs(gap).alias("gap"), wait.alias("wait"), "order", "payment").alias("priority"),
    )


def closest_pairs(pairs: DataFrame, folder: str) -> DataFrame:
    """The pairs kept when all are gone through by priority and each side is used once.

    A pair that comes first for both its sides is kept whatever happens elsewhere,
    so each pass keeps all such pairs at once and drops those that lost a side.
    Passes are written to ``folder`` and repeated until no pair is open. Most end
    after a few; equal orders at the same minute take one pass each.
    """
    spark = pairs.sparkSession
    of_order, of_payment = Window.partitionBy("order"), Window.partitionBy("payment")
    passes: list[str] = []
    while True:
        marked = (
            pairs.withColumn("best", c("priority") == F.min("priority").over(of_order))
            .withColumn("kept", c("best") & (c("priority") == F.min("priority").over(of_payment)))
            .withColumn("used", F.max("kept").over(of_payment))
            .withColumn("used", c("used") | F.max("kept").over(of_order))
        )
        passes.append(f"{folder}/pass={len(passes)}")
        marked.where(c("kept") | ~c("used")).drop("best", "used").write.parquet(passes[-1])
        pairs = spark.read.parquet(passes[-1]).where(~c("kept")).drop("kept")
        if pairs.isEmpty():
            return spark.read.parquet(*passes).where("kept").drop("kept", "priority")


def match_payments_to_orders(inputs: TenderInputs) -> DataFrame:
    """One row per pair, per payment without an order and per order without a payment."""
    folder = fresh_dir(inputs.payments.sparkSession, "payment-match")
    if not inputs.footers_dropped:
        inputs = replace(inputs, payments=drop_file_footers(inputs.payments, keep_in_place=True), footers_dropped=True)
    payments, orders = _side(platform_tenders(inputs), "payment", folder), _side(active_export_orders(inputs), "order", folder)
    pairs = closest_pairs(possible_pairs(payments, orders), f"{folder}/pairs")
    of_payments = payments.join(pairs, "payment", "left").select(
        F.when(c("order").isNull(), "no_order").otherwise("matched").alias("outcome"), "store", "day",
        c("order_id").alias("pos_order_id"), c("ts").alias("pos_ts"), c("amount").alias("pos_amount"),
        "platform_order_id", "platform_ts", "platform_amount",
    )
    of_orders = orders.join(pairs.select("order"), "order", "left_anti").select(
        F.lit("no_payment").alias("outcome"), "store", "day",
        c("order_id").alias("platform_order_id"), c("ts").alias("platform_ts"), c("amount").alias("platform_amount"),
    )
    both = of_payments.unionByName(of_orders, allowMissingColumns=True)
    return both.withColumn("variance", pair_variance(c("pos_amount"), c("platform_amount")))
