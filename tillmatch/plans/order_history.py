"""Every version of each platform order with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmatch.plans.upsert import latest_versions

c = F.col

# One row of an order per export; what the history is made from.
OBSERVATION_KEY = ("order_id", "exported_at")
STATE_COLUMNS = [
    "restaurant_name", "received_at", "order_status", "subtotal", "cancellation_reason", "cancellation_owner", "payment_method",
]


def order_versions(orders: DataFrame) -> DataFrame:
    """The versions of each order: a new one starts where any state column differs
    from the export before. An order that returns to an earlier state gets a
    further version.

    The exports of one order are sorted in one task; they are as many as the times
    it was exported. ``valid_to`` is null for the version that still holds.
    """
    seen = latest_versions(orders, *OBSERVATION_KEY)
    in_time = Window.partitionBy("order_id").orderBy("exported_at")
    state = F.struct(*STATE_COLUMNS)
    # An order's first export has no row before it, so the struct there is null.
    starts = seen.withColumn("before", F.lag(state).over(in_time)).where(~state.eqNullSafe(c("before")))
    return starts.select(
        "order_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        c("exported_at").alias("valid_from"),
        F.lead("exported_at").over(in_time).alias("valid_to"),
        *STATE_COLUMNS,
    )


def orders_as_of(history: DataFrame, moment) -> DataFrame:
    """The orders as the platform reported them at ``moment``, to rebuild a past report."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((c("valid_from") <= at) & (c("valid_to").isNull() | (c("valid_to") > at)))
