"""Canonical layouts: every export renamed and parsed once, as all later steps expect.

Order sides share ``store``, ``ts``, ``day``, ``time``, ``order_id``,
``amount``, ``source_file`` and ``row_no``; the file position
(``source_file``, ``row_no``) keeps input order where the reconciliation
depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.functions.money import parse_amount, parse_locale_amount, to_money
from tillmatch.functions.text import (
    PLATFORM_NAME,
    order_ref,
    payment_file_store,
    reference_store,
    strip_float_suffix,
    strip_literal,
)
from tillmatch.functions.timefmt import (
    POS_PAYMENT_FORMAT,
    SPANISH_EXPORT_FORMAT,
    day_of,
    parse_timestamp,
    time_of,
)
from tillmatch.operators.footers import drop_file_footers
from tillmatch.operators.joins import broadcast_if_small

# Status values as the exports write them; comparisons are exact.
PLATFORM_CANCELLED = "Cancelled"
EXPORT_CANCELLED = "Cancelado"
DELIVERY_ORDER_TYPE = "H"
COMPLETED_STATUS = "Completed"

c = F.col


def is_active(status) -> F.Column:
    """An order counts as a sale unless its status is exactly the cancelled
    value; a missing status counts."""
    return status.isNull() | (status != F.lit(PLATFORM_CANCELLED))


# ---------------------------------------------------------------- ledger chain


def directory_codes(directory: DataFrame) -> DataFrame:
    """Dictionary rows usable for mapping: a non-null code, less a trailing ``.0``."""
    return directory.where(c("store_code").isNotNull()).select(
        c("store_name").alias("restaurant_name"), strip_float_suffix(c("store_code")).alias("store")
    )


def map_store_codes(orders: DataFrame, directory: DataFrame) -> DataFrame:
    """Platform orders with the store code of their restaurant name.

    Exact name match; unmatched rows drop and a name listed twice yields two
    rows. The dictionary is a small dimension, broadcast after a size check.
    """
    return orders.join(broadcast_if_small(directory_codes(directory)), "restaurant_name", "inner")


def canonical_delivery_orders(orders: DataFrame, directory: DataFrame) -> DataFrame:
    mapped = map_store_codes(orders, directory)
    return mapped.select(
        c("store"),
        c("restaurant_name").alias("store_name"),
        c("order_id").cast("string").alias("order_id"),
        c("received_at").alias("ts"),
        day_of(c("received_at")).alias("day"),
        time_of(c("received_at")).alias("time"),
        c("order_status").alias("status"),
        is_active(c("order_status")).alias("active"),
        to_money(c("subtotal")).alias("amount"),
        c("cancellation_reason").alias("cancel_reason"),
        c("cancellation_owner").alias("cancel_owner"),
        c("source_file"),
        c("row_no"),
    )


def active_orders(canonical_orders: DataFrame) -> DataFrame:
    return canonical_orders.where(c("active")).drop("active")


def cancelled_by_reason(canonical_orders: DataFrame) -> DataFrame:
    """Mapped orders that carry a cancellation reason, whatever their status."""
    return canonical_orders.where(c("cancel_reason").isNotNull()).select(
        "store", "store_name", "ts", "order_id", "amount", "cancel_reason", "cancel_owner"
    )


CANONICAL_POS_COLUMNS = [
    "store", "order_id", "ts", "day", "time", "order_type", "status", "customer", "phone", "amount",
    "comments", "order_ref", "source_file", "row_no",
]


def canonical_pos_orders(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        strip_float_suffix(c("store")).alias("store"),
        c("order_number").cast("string").alias("order_id"),
        c("order_ts").alias("ts"),
        day_of(c("order_ts")).alias("day"),
        time_of(c("order_ts")).alias("time"),
        c("order_type"),
        c("order_status").alias("status"),
        c("customer_name").alias("customer"),
        c("phone"),
        to_money(c("final_price")).alias("amount"),
        c("comments"),
        order_ref(c("comments")).alias("order_ref"),
        c("source_file"),
        c("row_no"),
    )


def completed_delivery_tickets(canonical_tickets: DataFrame) -> DataFrame:
    """POS tickets of completed platform deliveries (type and status exact)."""
    return canonical_tickets.where(
        (c("order_type") == F.lit(DELIVERY_ORDER_TYPE)) & (c("status") == F.lit(COMPLETED_STATUS))
    )


def settlement_lines(ledger: DataFrame) -> DataFrame:
    """Ledger lines whose reference starts with the platform name (case matters)."""
    return ledger.where(c("reference").startswith(PLATFORM_NAME))


def canonical_ledger(ledger: DataFrame) -> DataFrame:
    return settlement_lines(ledger).select(
        c("entry_date").alias("day"),
        reference_store(c("reference")).alias("store"),
        to_money(c("amount")).alias("ledger_amount"),
        c("entry_no"),
        c("reference"),
        c("source_file"),
        c("row_no"),
    )


# ---------------------------------------------------------------- tender chain


def canonical_tenders(payments: DataFrame, drop_footers: bool = True) -> DataFrame:
    """Payment lines less each file's footer, tagged with their store."""
    ts = parse_timestamp(c("closed_at"), POS_PAYMENT_FORMAT)
    lines = drop_file_footers(payments) if drop_footers else payments
    return lines.select(
        payment_file_store(c("source_file")).alias("store"),
        c("tender_type").alias("tender"),
        parse_amount(c("payment_amount")).alias("amount"),
        ts.alias("ts"),
        day_of(ts).alias("day"),
        time_of(ts).alias("time"),
        c("employee"),
        strip_float_suffix(c("account_number")).alias("order_id"),
        c("source_file"),
        c("row_no"),
    )


def platform_tenders(payments: DataFrame, drop_footers: bool = True) -> DataFrame:
    """Payment lines paid through the platform, amounts read strictly: a line
    of this tender whose amount is not a number fails the job."""
    ts = parse_timestamp(c("closed_at"), POS_PAYMENT_FORMAT)
    lines = (drop_file_footers(payments) if drop_footers else payments).where(c("tender_type") == F.lit(PLATFORM_NAME))
    return lines.select(
        payment_file_store(c("source_file")).alias("store"),
        parse_amount(c("payment_amount"), strict=True, label="payment_amount").alias("amount"),
        ts.alias("ts"),
        day_of(ts).alias("day"),
        time_of(ts).alias("time"),
        c("employee"),
        strip_float_suffix(c("account_number")).alias("order_id"),
        c("source_file"),
        c("row_no"),
    )


def clean_text_cells(df: DataFrame, literal: str) -> DataFrame:
    """Every text cell with each occurrence of ``literal`` deleted; other
    columns, column names and order untouched."""
    return df.select(
        *[
            strip_literal(c(f.name), literal).alias(f.name) if f.dataType.simpleString() == "string" else c(f.name)
            for f in df.schema.fields
        ]
    )


def canonical_export_orders(export: DataFrame) -> DataFrame:
    ts = parse_timestamp(c("order_date"), SPANISH_EXPORT_FORMAT)
    status = c("order_status")
    return export.select(
        strip_literal(c("local_name")).alias("store"),
        c("restaurant_id"),
        c("order_id"),
        parse_locale_amount(c("order_total")).alias("amount"),
        ts.alias("ts"),
        day_of(ts).alias("day"),
        time_of(ts).alias("time"),
        status.alias("status"),
        (status.isNull() | (status != F.lit(EXPORT_CANCELLED))).alias("active"),
        strip_literal(c("cancelled_at")).alias("cancelled_at"),
        strip_literal(c("cancel_reason")).alias("cancel_reason"),
        strip_literal(c("cancel_type")).alias("cancel_type"),
        c("source_file"),
        c("row_no"),
    )


def export_cancelled_orders(export: DataFrame, literal: str) -> DataFrame:
    """Spanish-layout orders whose status is exactly the cancelled value."""
    cleaned = clean_text_cells(export, literal)
    return cleaned.where(c("order_status") == F.lit(EXPORT_CANCELLED)).select(
        parse_locale_amount(c("order_total")).alias("amount"),
        c("local_name").alias("store"),
        "restaurant_id",
        "order_id",
        "cancelled_at",
        "cancel_reason",
        "cancel_type",
    )
