"""CSV and workbook sources and sinks, and the input checks, on small
hand-made files. Names, amounts and people below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tillmatch import jobs
from tillmatch.plans.inputs import InputError, input_report, require_inputs
from tillmatch.sinks.csv_files import read_csv, write_csv
from tillmatch.sinks.workbooks import Sheet, write_store_workbooks

LINES = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
        T.StructField("employee", T.StringType()),
        T.StructField("row_no", T.LongType()),
    ]
)


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    rows = [
        ("Estación  Vieja", Decimal("7.25"), dt.datetime(2025, 1, 2, 3, 4, 5), dt.date(2025, 1, 2), " Ana ", 1),
        ("Café Sur+1", Decimal("-1.50"), None, None, 'say "hi", then', 2),
        (None, None, dt.datetime(2025, 6, 30, 23, 59, 59), dt.date(2025, 6, 30), "two\nlines", 3),
        ("Plaza, Norte", Decimal("0.00"), None, None, None, 4),
    ]
    df = spark.createDataFrame(rows, LINES)
    out = write_csv(df, str(tmp_path / "lines"))
    back = read_csv(spark, out, LINES)
    assert sorted(back.collect(), key=lambda r: r.row_no) == sorted(df.collect(), key=lambda r: r.row_no)


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


LEDGER = T.StructType(
    [
        T.StructField("entry_no", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("row_no", T.LongType()),
    ]
)


def write_table(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_input_checks_name_the_unusable_input(spark, tmp_path):
    folder = str(tmp_path / "inputs")
    write_table(folder, "store_directory", pa.table({"store_name": pa.array([], pa.string()), "store_code": pa.array([], pa.string())}))
    write_table(folder, "ledger_entries", pa.table({"entry_date": [dt.date(2025, 1, 1)], "reference": ["PedidosYa 1"]}))
    report = {r.table_name: r for r in input_report(spark, folder, ["store_directory", "ledger_entries"]).collect()}
    assert (report["store_directory"].rows, report["store_directory"].missing, report["store_directory"].ok) == (0, "", False)
    assert report["ledger_entries"].missing == "amount,entry_no,cost_center,source_code,entry_type,origin"
    assert not report["ledger_entries"].ok
    with pytest.raises(InputError, match="ledger_entries"):
        require_inputs(spark, folder, ["ledger_entries"])
    with pytest.raises(InputError, match="store_directory is empty"):
        require_inputs(spark, folder, ["store_directory"])
    with pytest.raises(InputError, match="pos_tickets does not exist"):
        require_inputs(spark, folder, ["pos_tickets"])


def test_long_tables_continue_on_further_sheets(spark, tmp_path):
    detail = spark.createDataFrame([("1033", i) for i in range(7)], "store string, n bigint")
    manifest = write_store_workbooks([Sheet("DETALLE", detail, "store", rank_col="n")], str(tmp_path / "books"),
                                     max_sheet_rows=3).collect()
    assert [(m.store, m.sheet, m.rows) for m in manifest] == [("1033", "DETALLE", 7)]
    with open(manifest[0].path.removeprefix("file:"), "rb") as f:
        content = f.read()
    names = zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml").decode()
    assert all(f'name="{n}"' in names for n in ["DETALLE", "DETALLE (2)", "DETALLE (3)", "DETALLE (4)"])


def test_a_flow_stops_when_an_input_lacks_a_column(spark, data_root, tmp_path):
    for name in ("pos_payments", "delivery_export_es"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").drop("order_total").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(InputError, match="delivery_export_es lacks columns: order_total"):
        jobs.tender_detail(spark, str(tmp_path))
