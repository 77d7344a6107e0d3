"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame

TABLES = ("store_directory", "delivery_orders", "pos_tickets", "ledger_entries", "pos_payments", "delivery_export_es")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def differences(con: duckdb.DuckDBPyConnection, got: DataFrame, sql: str, scratch: str) -> dict:
    """Row counts and the rows each side has beyond the other, as multisets."""
    got.write.parquet(scratch)
    con.sql(f"CREATE OR REPLACE VIEW got AS SELECT * FROM read_parquet('{scratch}/*.parquet')")
    con.sql(f"CREATE OR REPLACE VIEW want AS {sql}")
    got_cols = [r[0] for r in con.sql("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.sql("DESCRIBE want").fetchall()]
    extra = con.sql("SELECT * FROM got EXCEPT ALL SELECT * FROM want").fetchall()
    missing = con.sql("SELECT * FROM want EXCEPT ALL SELECT * FROM got").fetchall()
    return {
        "columns": (got_cols, want_cols) if got_cols != want_cols else None,
        "extra": extra[:5],
        "missing": missing[:5],
        "counts": (len(extra), len(missing)),
    }
