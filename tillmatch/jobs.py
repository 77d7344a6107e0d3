"""Runnable jobs: each takes a session and the folder holding the input
tables (``<name>.parquet``) and returns the result as a DataFrame.

Jobs that must leave files behind (report tables, cleaned exports, merged
downloads) write them into a fresh folder under the cluster's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmatch.plans import exports as X
from tillmatch.plans import ledger as L
from tillmatch.plans import order_match as OM
from tillmatch.plans import payment_match as PM
from tillmatch.plans import quality as Q
from tillmatch.plans import store_codes as SC
from tillmatch.plans import stray_settlements as SS
from tillmatch.plans import tender as TD
from tillmatch.plans.inputs import input_report
from tillmatch.plans.nightly import write_ledger_sheets, write_tender_sheets
from tillmatch.plans.order_history import OBSERVATION_KEY, order_versions
from tillmatch.operators.layouts import CANONICAL_POS_COLUMNS
from tillmatch.operators.layouts import canonical_pos_orders as canonical_pos_layout
from tillmatch.session import fresh_dir
from tillmatch.sinks.csv_files import read_csv, write_csv
from tillmatch.sinks.datasets import dataset_path, read_dataset, write_dataset
from tillmatch.sinks.workbooks import Sheet, write_store_workbooks as write_workbooks
from tillmatch.sources.tables import LEDGER_INPUTS, SCHEMAS, TENDER_INPUTS, read_table, read_tables, table_path
from tillmatch.streaming.file_loads import load_new_files, loaded_rows, run_file_stream
from tillmatch.streaming.current_orders import CurrentOrders
from tillmatch.streaming.incremental import ledger_summary_incremental as ledger_incremental
from tillmatch.streaming.incremental import tender_summary_incremental as tender_incremental
from tillmatch.streaming.platform_totals import current_totals, run_platform_totals

def _write_once(spark: SparkSession, df: DataFrame, run: str, name: str) -> DataFrame:
    return read_dataset(spark, write_dataset(df, dataset_path(run, name)), df.columns)


# ------------------------------------------------------------------ ledger flow


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger settlement lines against platform and POS totals (sheet CUADRE).

    Checks the four inputs, writes the unmapped-restaurant warning table and
    the summary into a fresh run folder, and returns the written summary.
    """
    inputs = L.read_ledger_inputs(spark, data_dir)
    run = fresh_dir(spark, "ledger-summary")
    write_dataset(L.unmapped_stores(inputs), dataset_path(run, "WARNING_UNMAPPED_STORES"))
    path = write_dataset(L.ledger_summary(inputs), dataset_path(run, "CUADRE"))
    return read_dataset(spark, path, L.SUMMARY_COLUMNS)


def ledger_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order pairs by amount rank with audit flags (sheet ANALISIS_PWR_PEDYA)."""
    inputs = L.read_ledger_inputs(spark, data_dir)
    path = write_dataset(L.ledger_detail(inputs, "amount"), dataset_path(fresh_dir(spark, "ledger-detail"), "ANALISIS_PWR_PEDYA"))
    return read_dataset(spark, path, L.DETAIL_COLUMNS)


def ledger_detail_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order pairs by order-number rank, with the minute lag."""
    return L.ledger_detail(L.read_ledger_inputs(spark, data_dir), "sequence")


def ledger_store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-facing view of the amount pairs (sheet ANALISIS_TIENDA)."""
    inputs = L.read_ledger_inputs(spark, data_dir)
    view = L.ledger_store_view(L.ledger_detail(inputs, "amount"))
    path = write_dataset(view, dataset_path(fresh_dir(spark, "ledger-store-view"), "ANALISIS_TIENDA"))
    return read_dataset(spark, path, L.STORE_VIEW_COLUMNS)


def ledger_sequence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary lines beside the order-number pairs of their store-day (sheet ANALISIS_TIENDA_MONTOS)."""
    inputs = L.read_ledger_inputs(spark, data_dir)
    run = fresh_dir(spark, "ledger-sequence")
    summary = _write_once(spark, L.ledger_summary(inputs, has_orders=True), run, "CUADRE")
    return _write_once(spark, L.ledger_sequence_report(inputs, summary), run, "ANALISIS_TIENDA_MONTOS")


def ledger_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped orders with a cancellation reason (sheet CANCELADAS)."""
    inputs = L.read_ledger_inputs(spark, data_dir, check=False)
    df = L.cancelled_orders(inputs)
    path = write_dataset(df, dataset_path(fresh_dir(spark, "ledger-cancelled"), "CANCELADAS"))
    return read_dataset(spark, path, df.columns)


def canonical_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform orders mapped to store codes in the canonical layout, written partitioned by day."""
    df = L.canonical_orders(L.read_ledger_inputs(spark, data_dir, check=False))
    path = write_dataset(df, fresh_dir(spark, "canonical-delivery-orders"), partition_by=["day"])
    return read_dataset(spark, path, df.columns)


def canonical_pos_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """POS tickets in the canonical layout, written partitioned by day."""
    df = L.canonical_tickets(L.read_ledger_inputs(spark, data_dir, check=False))
    path = write_dataset(df, fresh_dir(spark, "canonical-pos-orders"), partition_by=["day"])
    return read_dataset(spark, path, df.columns)


def canonical_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.settlement_lines(L.read_ledger_inputs(spark, data_dir, check=False))


def active_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.active_orders(L.read_ledger_inputs(spark, data_dir, check=False))


def completed_delivery_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.completed_tickets(L.read_ledger_inputs(spark, data_dir, check=False))


def silent_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.silent_cancellations(L.read_ledger_inputs(spark, data_dir, check=False))


def daily_platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_platform_totals(L.read_ledger_inputs(spark, data_dir, check=False))


def daily_pair_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_pair_variance(L.read_ledger_inputs(spark, data_dir, check=False))


def compare_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.compare_pairings(L.read_ledger_inputs(spark, data_dir))


def rank_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ranks(L.read_ledger_inputs(spark, data_dir, check=False), "amount")


def rank_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ranks(L.read_ledger_inputs(spark, data_dir, check=False), "sequence")


def sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sort_pairs(L.ledger_detail(L.read_ledger_inputs(spark, data_dir, check=False)))


def sort_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sort_by_variance(L.ledger_detail(L.read_ledger_inputs(spark, data_dir, check=False)))


def ref_mismatch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ref_mismatch_pairs(L.read_ledger_inputs(spark, data_dir, check=False))


def cancelled_refs_rung_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.cancelled_refs_rung_up(L.read_ledger_inputs(spark, data_dir, check=False))


def unmapped_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.unmapped_stores(L.read_ledger_inputs(spark, data_dir, check=False))


def duplicate_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_store_names(L.read_ledger_inputs(spark, data_dir, check=False))


def unmapped_platform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.unmapped_platform_sales(L.read_ledger_inputs(spark, data_dir, check=False))


def store_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.store_day_coverage(L.read_ledger_inputs(spark, data_dir, check=False))


def platform_only_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.platform_only_days(L.read_ledger_inputs(spark, data_dir, check=False))


def multi_line_ledger_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.multi_line_ledger_days(L.read_ledger_inputs(spark, data_dir, check=False))


def monthly_store_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: ledger, platform and POS totals and the gaps between them."""
    return L.monthly_store_residual(L.read_ledger_inputs(spark, data_dir, check=False))


def odd_ledger_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.odd_ledger_references(L.read_ledger_inputs(spark, data_dir, check=False))


def match_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed delivery ticket beside the platform order its comment names."""
    return OM.match_by_order_id(L.read_ledger_inputs(spark, data_dir, check=False))


def daily_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store-day's gap between till and platform, split into its causes."""
    return OM.daily_gap_causes(OM.match_by_order_id(L.read_ledger_inputs(spark, data_dir, check=False)))


def restated_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days whose platform sales changed after they were first reported."""
    return OM.restated_store_days(read_table(spark, data_dir, "delivery_orders"), read_table(spark, data_dir, "store_directory"))


def propose_store_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's store code by its tickets; new ones are also written as a
    table that the directory can take in."""
    run = fresh_dir(spark, "store-codes")
    proposals = _write_once(spark, SC.propose_store_codes(L.read_ledger_inputs(spark, data_dir, check=False)), run, "PROPOSED_CODES")
    write_dataset(SC.directory_additions(proposals), dataset_path(run, "STORE_DIRECTORY_ADDITIONS"))
    return proposals


def place_stray_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement lines that the summary cannot place, with the store and day they fit."""
    return SS.place_stray_settlements(L.read_ledger_inputs(spark, data_dir, check=False))


# ------------------------------------------------------------------ checks


def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, missing columns and usability of every input of both flows."""
    names = ("store_directory", "delivery_orders", "pos_tickets", "ledger_entries", *TENDER_INPUTS)
    assert set(LEDGER_INPUTS) <= set(names)
    return input_report(spark, data_dir, names)


# ------------------------------------------------------------------ tender flow


def tender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform-tender payments beside active platform orders per store-day (sheet CUADRE)."""
    inputs = TD.read_tender_inputs(spark, data_dir)
    path = write_dataset(TD.tender_summary(inputs), dataset_path(fresh_dir(spark, "tender-summary"), "CUADRE"))
    return read_dataset(spark, path, TD.SUMMARY_COLUMNS)


def tender_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.tender_detail(TD.read_tender_inputs(spark, data_dir))


def tender_detail_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tender audit paired by time, with the minutes between payment and order."""
    return TD.tender_detail_by_sequence(TD.read_tender_inputs(spark, data_dir))


def match_payments_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform payment beside the order it paid for, by amount and time."""
    return PM.match_payments_to_orders(TD.read_tender_inputs(spark, data_dir, check=False))


def tender_daily_pair_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store-day of the tender pairing: summed difference and pairs by kind."""
    return TD.tender_daily_pair_variance(TD.read_tender_inputs(spark, data_dir, check=False))


def tender_store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-facing view of the tender pairs (sheet ANALISIS TIENDA)."""
    view = TD.tender_store_view(TD.tender_detail(TD.read_tender_inputs(spark, data_dir)))
    path = write_dataset(view, dataset_path(fresh_dir(spark, "tender-store-view"), "ANALISIS TIENDA"))
    return read_dataset(spark, path, TD.STORE_VIEW_COLUMNS)


def tender_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish-layout orders with status Cancelado (sheet ORDENES CANCELADAS)."""
    df = TD.tender_cancelled_orders(TD.read_tender_inputs(spark, data_dir, check=False))
    path = write_dataset(df, dataset_path(fresh_dir(spark, "tender-cancelled"), "ORDENES CANCELADAS"))
    return read_dataset(spark, path, TD.CANCELLED_COLUMNS)


def tender_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store-day: tender pairs flagged as surplus, shortfall or within tolerance."""
    return TD.tender_pair_labels(TD.read_tender_inputs(spark, data_dir, check=False))


def tender_missing_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.tender_missing_stores(TD.read_tender_inputs(spark, data_dir, check=False))


def tender_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.tender_missing_dates(TD.read_tender_inputs(spark, data_dir, check=False))


def tender_platform_only_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.tender_platform_only_days(TD.read_tender_inputs(spark, data_dir, check=False))


def canonical_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.canonical_tenders(TD.read_tender_inputs(spark, data_dir, check=False))


def platform_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.platform_tenders(TD.read_tender_inputs(spark, data_dir, check=False))


def canonical_export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.canonical_export_orders(TD.read_tender_inputs(spark, data_dir, check=False))


def daily_tender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.daily_tender_totals(TD.read_tender_inputs(spark, data_dir, check=False))


def daily_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.daily_export_totals(TD.read_tender_inputs(spark, data_dir, check=False))


def drop_file_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.footerless_lines(TD.read_tender_inputs(spark, data_dir, check=False))


def tag_store_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return TD.file_stores(TD.read_tender_inputs(spark, data_dir, check=False))


# ------------------------------------------------------------------ export files


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge split payment downloads into one CSV per store, footers dropped;
    returns the merged lines as written."""
    merged = X.merge_split_downloads(read_table(spark, data_dir, "pos_payments"))
    out = X.write_merged_downloads(merged, fresh_dir(spark, "merged-exports"))
    return X.read_merged_downloads(spark, out)


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete ' Resto' from every text cell of the Spanish export; writes the
    cleaned export as CSV and returns it as written."""
    cleaned = X.clean_export(read_table(spark, data_dir, "delivery_export_es"))
    out = X.write_clean_export(cleaned, fresh_dir(spark, "clean-export"))
    return X.read_clean_export(spark, out)


def write_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tender lines written as CSV and read back with their types."""
    lines = TD.canonical_tenders(TD.read_tender_inputs(spark, data_dir, check=False))
    out = write_csv(lines, fresh_dir(spark, "tender-lines-csv"))
    return read_csv(spark, out, lines.schema)


# ------------------------------------------------------------------ reports


def write_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables of a ledger run as datasets; returns sheet and rows."""
    return write_ledger_sheets(L.read_ledger_inputs(spark, data_dir), fresh_dir(spark, "ledger-report"))


def write_tender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CUADRE, ANALISIS TIENDA and ORDENES CANCELADAS of a tender run."""
    return write_tender_sheets(TD.read_tender_inputs(spark, data_dir), fresh_dir(spark, "tender-report"))


def _written_manifest(spark: SparkSession, manifest: DataFrame, run: str) -> DataFrame:
    path = write_dataset(manifest, dataset_path(run, "_manifest"))
    return read_dataset(spark, path, ["store", "sheet", "rows", "path"])


def write_store_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One workbook per store with the four sheets of a ledger run; returns
    the manifest. The pairs are computed once and serve both pair sheets."""
    inputs = L.read_ledger_inputs(spark, data_dir)
    run = fresh_dir(spark, "store-workbooks")
    detail = _write_once(spark, L.ledger_detail(inputs, "amount"), run, "ANALISIS_PWR_PEDYA")
    sheets = [
        Sheet("CUADRE", L.ledger_summary(inputs), "store", day_col="day"),
        Sheet("ANALISIS_PWR_PEDYA", detail, "store", "day", "rank"),
        Sheet("ANALISIS_TIENDA", detail, "store", "day", "rank", columns=L.STORE_VIEW_COLUMNS),
        Sheet("CANCELADAS", L.cancelled_orders(inputs), "store"),
    ]
    return _written_manifest(spark, write_workbooks(sheets, f"{run}/workbooks"), run)


def write_tender_store_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One workbook per store with the three sheets of a tender run; the
    store view goes to the store of its pair."""
    inputs = TD.read_tender_inputs(spark, data_dir)
    sheets = [
        Sheet("CUADRE", TD.tender_summary(inputs), "store", day_col="day"),
        Sheet("ANALISIS TIENDA", TD.tender_detail(inputs), "store", "day", "rank", columns=TD.STORE_VIEW_COLUMNS),
        Sheet("ORDENES CANCELADAS", TD.tender_cancelled_orders(inputs), "store"),
    ]
    run = fresh_dir(spark, "tender-workbooks")
    return _written_manifest(spark, write_workbooks(sheets, f"{run}/workbooks"), run)


def collect_store_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary sheets of a run's store workbooks, gathered into one table."""
    manifest = write_store_workbooks(spark, data_dir)
    folder = manifest.select("path").first()["path"].rsplit("/", 1)[0]
    return L.collect_summaries(spark, folder)


# ------------------------------------------------------------------ quality


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the flows cannot use, written as the quarantine table."""
    names = ("pos_payments", "delivery_export_es", "delivery_orders", "pos_tickets", "ledger_entries")
    df = Q.quarantine_bad_rows(read_tables(spark, data_dir, names))
    path = write_dataset(df, dataset_path(fresh_dir(spark, "quarantine"), "QUARANTINE"))
    return read_dataset(spark, path, Q.QUARANTINE_COLUMNS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("delivery_orders", "pos_tickets", "ledger_entries", "pos_payments", "delivery_export_es")
    return Q.repeated_lines(read_tables(spark, data_dir, names))


def late_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_store_days(read_table(spark, data_dir, "delivery_orders"))


# ------------------------------------------------------------------ incremental loads


def upsert_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the platform exports into a current-orders table keyed by order id,
    taking the export files in as a stream, each file once."""
    table = CurrentOrders(spark, fresh_dir(spark, "current-orders"))
    table.ingest(table_path(data_dir, "delivery_orders"))
    return table.current()


def delivery_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each platform order with the time it was valid. The exports
    are merged into a stored table first, so late ones find their place."""
    table = CurrentOrders(spark, fresh_dir(spark, "order-history"), keys=OBSERVATION_KEY)
    table.ingest(table_path(data_dir, "delivery_orders"))
    return order_versions(table.current())


def pos_tickets_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load POS ticket files into the canonical POS table (partitioned by
    day), each file once."""
    run = fresh_dir(spark, "pos-orders")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        load_new_files(batch, batch_id, run, canonical_pos_layout, partition_by=["day"])

    run_file_stream(spark, table_path(data_dir, "pos_tickets"), SCHEMAS["pos_tickets"], f"{run}/checkpoint", on_batch)
    return loaded_rows(spark, run).select(*CANONICAL_POS_COLUMNS)


def ledger_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger summary kept current from platform, POS and ledger file streams."""
    directory = read_table(spark, data_dir, "store_directory")
    job = ledger_incremental(spark, fresh_dir(spark, "ledger-incremental"), directory)
    job.ingest({n: table_path(data_dir, n) for n in ("delivery_orders", "pos_tickets", "ledger_entries")})
    return job.current()


def tender_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender summary kept current from payment and export file streams."""
    job = tender_incremental(spark, fresh_dir(spark, "tender-incremental"))
    job.ingest({n: table_path(data_dir, n) for n in TENDER_INPUTS})
    return job.current()


def platform_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running platform totals per store-day from the platform export stream."""
    root = fresh_dir(spark, "platform-totals")
    directory = read_table(spark, data_dir, "store_directory")
    run_platform_totals(spark, table_path(data_dir, "delivery_orders"), directory, root)
    return current_totals(spark, root)
