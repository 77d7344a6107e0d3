"""Tickets matched to platform orders by the id that the cashier noted.

Pairing by position tells how far two systems are apart on a day, not which order
is meant. Here each completed delivery ticket goes to the order that its comment
names. The first ticket of an order claims it; further ones are repeated charges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.functions.money import MONEY, money_sum, pair_variance, to_money
from tillmatch.functions.timefmt import day_of
from tillmatch.operators.joins import broadcast_if_small
from tillmatch.operators.layouts import PLATFORM_CANCELLED, directory_codes, is_active
from tillmatch.plans.ledger import LedgerInputs, completed_tickets
from tillmatch.plans.upsert import VERSION_KEY, latest_versions

c = F.col

MATCH_COLUMNS = [
    "outcome", "store", "day", "pos_order_id", "order_ref", "platform_order_id", "pos_amount", "platform_amount", "variance",
]

# Causes of a store-day's gap and the outcomes whose differences they sum.
GAP_CAUSES = {
    "price_difference": ("matched",),
    "repeated_charge": ("repeat_ref",),
    "cancelled_charge": ("cancelled",),
    "no_known_order": ("no_ref", "unknown_ref"),
    "no_ticket": ("no_ticket",),
}


def match_by_order_id(inputs: LedgerInputs) -> DataFrame:
    """One row per ticket with its ``outcome``, and one per order without a ticket.

    A line loaded twice is one ticket, and an order counts in its latest version.
    The first ticket of each order is found by aggregation, so a reference that
    very many tickets share is combined before the shuffle.
    """
    position = F.struct(c("ts").isNull().alias("no_ts"), "ts", "source_file", "row_no")
    tickets = completed_tickets(inputs).select("store", "day", "order_id", "order_ref", "amount", position.alias("position")).distinct()
    claims = tickets.where(c("order_ref").isNotNull()).groupBy("order_ref").agg(F.min("position").alias("claim"))

    orders = latest_versions(inputs.orders).select(
        c("order_id").cast("string").alias("platform_order_id"), "restaurant_name", day_of(c("received_at")).alias("order_day"),
        to_money(c("subtotal")).alias("order_amount"), is_active(c("order_status")).alias("active"),
    )
    claimed = orders.join(claims, c("platform_order_id") == c("order_ref"), "left").drop("order_ref")

    named = tickets.join(claimed.where(c("claim").isNotNull()), c("order_ref") == c("platform_order_id"), "left")
    outcome = (
        F.when(c("order_ref").isNull(), "no_ref").when(c("platform_order_id").isNull(), "unknown_ref")
        .when(~c("active"), PLATFORM_CANCELLED.lower()).when(c("position") == c("claim"), "matched").otherwise("repeat_ref")
    )
    of_tickets = named.select(
        outcome.alias("outcome"), "store", "day", c("order_id").alias("pos_order_id"), "order_ref", "platform_order_id",
        c("amount").alias("pos_amount"), F.when(outcome == "matched", c("order_amount")).alias("platform_amount"),
    )

    codes = directory_codes(inputs.directory).groupBy("restaurant_name").agg(F.min("store").alias("store"))
    unclaimed = claimed.where(c("claim").isNull() & c("active")).join(broadcast_if_small(codes), "restaurant_name", "left")
    missing = F.lit(None).cast("string")
    of_orders = unclaimed.select(
        F.lit("no_ticket").alias("outcome"), "store", c("order_day").alias("day"), missing.alias("pos_order_id"), missing.alias("order_ref"),
        "platform_order_id", F.lit(None).cast(MONEY).alias("pos_amount"), c("order_amount").alias("platform_amount"),
    )
    return of_tickets.unionByName(of_orders).withColumn("variance", pair_variance(c("pos_amount"), c("platform_amount"))).select(*MATCH_COLUMNS)


def daily_gap_causes(matches: DataFrame) -> DataFrame:
    """Each store-day's gap between till and platform, split into causes that add up to it."""
    of = lambda outcomes: money_sum(F.when(c("outcome").isin(*outcomes), c("variance")))
    return matches.groupBy("store", "day").agg(money_sum(c("variance")).alias("gap"), *[of(outcomes).alias(cause) for cause, outcomes in GAP_CAUSES.items()])


def restated_store_days(orders: DataFrame, directory: DataFrame) -> DataFrame:
    """Store-days whose platform sales changed after they were first reported.

    An order is first reported by exports of its own day or the day after. Its
    first and its current version come from one aggregation.
    """
    version = F.struct(*VERSION_KEY, "restaurant_name", "received_at", "order_status", "subtotal")
    in_time = day_of(c("exported_at")) <= F.date_add(day_of(c("received_at")), 1)
    versions = orders.groupBy("order_id").agg(F.max(F.when(in_time, version)).alias("first"), F.max(version).alias("current"))
    tagged = F.array(F.struct(F.lit(True).alias("is_first"), c("first").alias("v")), F.struct(F.lit(False).alias("is_first"), c("current").alias("v")))
    rows = versions.select(F.explode(tagged).alias("t")).select("t.is_first", "t.v.*").where(c("received_at").isNotNull() & is_active(c("order_status")))
    mapped = rows.join(broadcast_if_small(directory_codes(directory)), "restaurant_name")
    amount = to_money(c("subtotal"))
    total = lambda kept: money_sum(F.when(kept, amount))
    count = lambda kept: F.count(F.when(kept, F.lit(1))).cast("bigint")
    is_first = c("is_first")
    days = mapped.groupBy("store", day_of(c("received_at")).alias("day")).agg(
        total(is_first).alias("first_total"), total(~is_first).alias("current_total"), count(is_first).alias("first_orders"), count(~is_first).alias("current_orders")
    )
    changed = (c("first_total") != c("current_total")) | (c("first_orders") != c("current_orders"))
    return days.where(changed).select(
        "store", "day", "first_total", "current_total", (c("current_total") - c("first_total")).cast(MONEY).alias("change"), "first_orders", "current_orders"
    )
