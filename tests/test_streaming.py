"""Incremental jobs fed export files late, out of order, over several runs
with stops between, and with a file delivered twice: once everything is in,
each table equals the batch result over all rows."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tillmatch.operators.layouts import CANONICAL_POS_COLUMNS, canonical_pos_orders
from tillmatch.plans.reference_sql import reference_sql
from tillmatch.sources.tables import SCHEMAS, read_table, table_path
from tillmatch.streaming.current_orders import CurrentOrders
from tillmatch.streaming.file_loads import load_new_files, loaded_rows, run_file_stream
from tillmatch.streaming.incremental import ledger_summary_incremental, tender_summary_incremental
from tillmatch.streaming.platform_totals import current_totals, run_platform_totals

from helpers import differences, duck


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def export_files(data_dir: str, name: str) -> list[str]:
    table = pq.read_table(table_path(data_dir, name), columns=["source_file"])
    return sorted(set(table.column("source_file").to_pylist()))


def deliver(data_dir: str, name: str, landing: str, files: list[str], tag: str) -> None:
    """Write the rows of ``files`` as one new parquet file in ``landing``."""
    table = pq.read_table(table_path(data_dir, name))
    part = table.filter(pc.is_in(table.column("source_file"), value_set=pa.array(files)))
    os.makedirs(landing, exist_ok=True)
    pq.write_table(part, f"{landing}/{tag}.parquet")


def halves(files: list[str]) -> tuple[list[str], list[str]]:
    """Files split in two, the second run taking the earlier half (late files)."""
    return files[len(files) // 2:], files[: len(files) // 2]


def assert_matches(spark, data_dir, got, sql_name, tmp_path):
    diff = differences(duck(data_dir), got, reference_sql(sql_name), str(tmp_path / uuid.uuid4().hex))
    assert diff["columns"] is None, diff["columns"]
    assert diff["counts"] == (0, 0), diff


def test_ledger_summary_over_late_and_repeated_files(spark, data_dir, tmp_path):
    names = ("delivery_orders", "pos_tickets", "ledger_entries")
    landing = {n: str(tmp_path / "landing" / n) for n in names}
    job = ledger_summary_incremental(spark, str(tmp_path / "job"), read_table(spark, data_dir, "store_directory"))
    split = {n: halves(export_files(data_dir, n)) for n in names}
    for n in names:
        deliver(data_dir, n, landing[n], split[n][0], "run1")
    job.ingest(landing)
    for n in names:
        deliver(data_dir, n, landing[n], split[n][1], "run2")
        deliver(data_dir, n, landing[n], split[n][0][:1], "again")  # a file sent twice
    job.ingest(landing, files_per_batch=1)
    assert_matches(spark, data_dir, job.current(), "ledger_summary", tmp_path)


def test_tender_summary_over_late_and_repeated_files(spark, data_dir, tmp_path):
    names = ("pos_payments", "delivery_export_es")
    landing = {n: str(tmp_path / "landing" / n) for n in names}
    job = tender_summary_incremental(spark, str(tmp_path / "job"))
    split = {n: halves(export_files(data_dir, n)) for n in names}
    for n in names:
        deliver(data_dir, n, landing[n], split[n][0], "run1")
    job.ingest(landing)
    for n in names:
        deliver(data_dir, n, landing[n], split[n][1], "run2")
        deliver(data_dir, n, landing[n], split[n][0][-1:], "again")
    job.ingest(landing)
    assert_matches(spark, data_dir, job.current(), "tender_summary", tmp_path)


def test_current_orders_ignore_load_order_and_repeats(spark, data_dir, tmp_path):
    landing = str(tmp_path / "landing")
    files = export_files(data_dir, "delivery_orders")
    table = CurrentOrders(spark, str(tmp_path / "orders"), block_size=500)
    late, early = halves(files)
    deliver(data_dir, "delivery_orders", landing, late, "run1")
    table.ingest(landing)
    deliver(data_dir, "delivery_orders", landing, early, "run2")
    deliver(data_dir, "delivery_orders", landing, late[:2], "again")
    table.ingest(landing, files_per_batch=1)
    table.ingest(landing)  # nothing new: no change
    assert_matches(spark, data_dir, table.current(), "upsert_delivery_orders", tmp_path)


def test_platform_totals_resume_after_stop(spark, data_dir, tmp_path):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "totals")
    directory = read_table(spark, data_dir, "store_directory")
    files = export_files(data_dir, "delivery_orders")
    late, early = halves(files)
    deliver(data_dir, "delivery_orders", landing, late, "run1")
    run_platform_totals(spark, landing, directory, root)
    deliver(data_dir, "delivery_orders", landing, early, "run2")
    run_platform_totals(spark, landing, directory, root)
    run_platform_totals(spark, landing, directory, root)  # restart with nothing new
    assert_matches(spark, data_dir, current_totals(spark, root), "daily_platform_totals", tmp_path)


def test_pos_tickets_load_each_file_once(spark, data_dir, tmp_path):
    landing = str(tmp_path / "landing")
    target = str(tmp_path / "pos")
    files = export_files(data_dir, "pos_tickets")

    def on_batch(batch, batch_id):
        load_new_files(batch, batch_id, target, canonical_pos_orders, partition_by=["day"])

    late, early = halves(files)
    deliver(data_dir, "pos_tickets", landing, late, "run1")
    run_file_stream(spark, landing, SCHEMAS["pos_tickets"], f"{target}/checkpoint", on_batch)
    deliver(data_dir, "pos_tickets", landing, early + late[:1], "run2")  # one file again
    run_file_stream(spark, landing, SCHEMAS["pos_tickets"], f"{target}/checkpoint", on_batch)
    got = loaded_rows(spark, target).select(*CANONICAL_POS_COLUMNS)
    assert_matches(spark, data_dir, got, "canonical_pos_orders", tmp_path)


def test_an_export_file_may_arrive_in_several_landing_files(spark, data_dir, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "pos")
    spark.read.parquet(f"{data_dir}/pos_tickets.parquet").repartition(4).write.parquet(landing)

    def on_load(rows, number):
        load_new_files(rows, number, target, canonical_pos_orders, partition_by=["day"])

    for _ in range(2):  # the second run finds nothing new
        run_file_stream(spark, landing, SCHEMAS["pos_tickets"], f"{target}/checkpoint", on_load, files_per_batch=1)
    got = loaded_rows(spark, target).select(*CANONICAL_POS_COLUMNS)
    assert_matches(spark, data_dir, got, "canonical_pos_orders", tmp_path)
