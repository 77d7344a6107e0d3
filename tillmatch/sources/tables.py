"""The raw exports both reconciliation flows receive, with fixed schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with a
fixed schema, after a look at the columns the files have, makes a changed
export fail at once instead of deep inside a flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Hand-kept dictionary from platform restaurant name to store code.
    "store_directory": _schema(("store_name", S), ("store_code", S)),
    # Platform order export, English layout.
    "delivery_orders": _schema(
        ("order_id", L), ("restaurant_name", S), ("received_at", TS), ("order_status", S),
        ("subtotal", D), ("cancellation_reason", S), ("cancellation_owner", S),
        ("payment_method", S), ("exported_at", TS), ("source_file", S), ("row_no", L),
    ),
    # POS ticket export.
    "pos_tickets": _schema(
        ("store", S), ("order_number", L), ("order_ts", TS), ("order_type", S),
        ("order_status", S), ("customer_name", S), ("phone", S), ("final_price", D),
        ("comments", S), ("source_file", S), ("row_no", L),
    ),
    # Accounting ledger export, one journal line per row.
    "ledger_entries": _schema(
        ("entry_no", S), ("entry_date", DT), ("reference", S), ("amount", D),
        ("cost_center", S), ("source_code", S), ("entry_type", S), ("origin", S),
        ("extra_1", S), ("extra_2", S), ("source_file", S), ("row_no", L),
    ),
    # POS payment lines, as text.
    "pos_payments": _schema(
        ("source_file", S), ("row_no", L), ("tender_type", S), ("payment_amount", S),
        ("closed_at", S), ("employee", S), ("account_number", S),
    ),
    # Platform order export, Spanish layout, as text.
    "delivery_export_es": _schema(
        ("local_name", S), ("restaurant_id", S), ("order_id", S), ("order_date", S),
        ("order_total", S), ("order_status", S), ("cancelled_at", S), ("cancel_reason", S),
        ("cancel_type", S), ("source_file", S), ("row_no", L),
    ),
}

# Columns each flow reads from each input, in the order they are reported.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "store_directory": ("store_name", "store_code"),
    "delivery_orders": (
        "restaurant_name", "order_id", "received_at", "order_status", "subtotal",
        "cancellation_reason", "cancellation_owner",
    ),
    "pos_tickets": (
        "store", "order_number", "order_ts", "order_type", "order_status", "customer_name",
        "phone", "final_price", "comments",
    ),
    "ledger_entries": (
        "entry_date", "reference", "amount", "entry_no", "cost_center", "source_code",
        "entry_type", "origin",
    ),
    "pos_payments": (
        "source_file", "tender_type", "payment_amount", "closed_at", "employee", "account_number",
    ),
    "delivery_export_es": (
        "local_name", "restaurant_id", "order_id", "order_date", "order_total", "order_status",
        "cancelled_at", "cancel_reason", "cancel_type",
    ),
}


class InputError(ValueError):
    """An input of a flow is missing, empty or lacks a column the flow reads."""


LEDGER_INPUTS = ("ledger_entries", "store_directory", "delivery_orders", "pos_tickets")
TENDER_INPUTS = ("pos_payments", "delivery_export_es")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw export table, read with its fixed schema.

    Raises :class:`InputError` when the files lack a column that the flows
    read: with a fixed schema it would silently read as null.
    """
    found = spark.read.parquet(table_path(data_dir, name)).columns
    lacking = [column for column in REQUIRED_COLUMNS[name] if column not in found]
    if lacking:
        raise InputError(f"input {name} lacks columns: {', '.join(lacking)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
