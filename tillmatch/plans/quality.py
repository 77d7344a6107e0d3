"""Data-quality reports over the raw exports: rows the flows cannot use,
lines loaded more than once, and days that late exports reach back into."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.functions.money import PLAIN_NUMBER, parse_locale_amount
from tillmatch.functions.text import PLATFORM_NAME
from tillmatch.functions.timefmt import POS_PAYMENT_FORMAT, SPANISH_EXPORT_FORMAT, parse_timestamp
from tillmatch.operators.footers import drop_file_footers
from tillmatch.operators.layouts import DELIVERY_ORDER_TYPE

c = F.col

QUARANTINE_COLUMNS = ["table_name", "source_file", "row_no", "column_name", "value"]
# Lines that one task counts the copies of.
LINES_PER_TASK = 250_000
# Default cutoff of the run whose late rows are looked for.
DEFAULT_SINCE = dt.datetime(2025, 6, 1)


def _failures(df: DataFrame, table: str, checks: dict[str, F.Column]) -> DataFrame:
    """One row per (row, failing column); ``checks`` maps a column to its failure test.
    The checks are stacked with one ``explode`` so the table is scanned once."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                fails.alias("fails"),
                (c(name) if dict(df.dtypes)[name] == "string" else F.lit(None).cast("string")).alias("value"),
            )
            for name, fails in checks.items()
        ]
    )
    return (
        df.select("source_file", "row_no", F.explode(entries).alias("_check"))
        .where(c("_check.fails"))
        .select(
            F.lit(table).alias("table_name"), "source_file", "row_no",
            c("_check.column_name").alias("column_name"), c("_check.value").alias("value"),
        )
    )


def quarantine_bad_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose amounts or times the flows cannot use, with the failing
    column and its raw text; exact repeats give one row."""
    payments = drop_file_footers(tables["pos_payments"]).where(c("tender_type") == F.lit(PLATFORM_NAME))
    export = tables["delivery_export_es"]
    orders = tables["delivery_orders"]
    tickets = tables["pos_tickets"].where(c("order_type") == F.lit(DELIVERY_ORDER_TYPE))
    ledger = tables["ledger_entries"].where(c("reference").startswith(PLATFORM_NAME))
    parts = [
        _failures(payments, "pos_payments", {
            "payment_amount": c("payment_amount").isNull() | ~c("payment_amount").rlike(PLAIN_NUMBER),
            "closed_at": parse_timestamp(c("closed_at"), POS_PAYMENT_FORMAT).isNull(),
        }),
        _failures(export, "delivery_export_es", {
            "order_total": parse_locale_amount(c("order_total")).isNull(),
            "order_date": parse_timestamp(c("order_date"), SPANISH_EXPORT_FORMAT).isNull(),
        }),
        _failures(orders, "delivery_orders", {
            "received_at": c("received_at").isNull(),
            "subtotal": c("subtotal").isNull(),
        }),
        _failures(tickets, "pos_tickets", {
            "order_ts": c("order_ts").isNull(),
            "final_price": c("final_price").isNull(),
        }),
        _failures(ledger, "ledger_entries", {
            "entry_date": c("entry_date").isNull(),
            "amount": c("amount").isNull(),
        }),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["table_name", "source_file", "row_no", "column_name"])


def repeated_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Export lines (file, line number) loaded more than once, per table.

    Nearly all lines differ, so what a task holds grows with its lines. They are
    dealt to as many tasks as their number asks for.
    """
    line = ["table_name", "source_file", "row_no"]
    parts = [df.select(F.lit(name).alias("table_name"), "source_file", "row_no") for name, df in tables.items()]
    lines = reduce(DataFrame.unionByName, parts)
    tasks = lines.count() // LINES_PER_TASK + 1
    copies = lines.repartition(tasks, *line).groupBy(*line).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return copies.where(c("copies") > 1)


def late_store_days(orders: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Restaurant-days that rows exported after ``since`` reach back into:
    exported after the cutoff, received on a day before the cutoff's day."""
    cutoff = F.lit(since).cast("timestamp_ntz")
    late = orders.where(
        c("received_at").isNotNull()
        & (c("exported_at") > cutoff)
        & (F.to_date("received_at") < F.to_date(cutoff))
    )
    return late.groupBy("restaurant_name", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.min("exported_at").alias("first_export"),
    )
