"""Both reconciliations over a delivery of exports, each gated by its own inputs.

A flow writes its sheets into a folder of its own run. They count as published
once the log, written last, lists them, so readers see all sheets of a flow or
none, also after a crash in the middle. A flow with an unusable input is stopped
before it computes anything; the other flow runs all the same.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmatch.plans import ledger as L
from tillmatch.plans import tender as TD
from tillmatch.plans.inputs import input_report
from tillmatch.sinks.datasets import dataset_path, read_dataset, write_dataset, write_report
from tillmatch.sources.tables import LEDGER_INPUTS, TENDER_INPUTS

LOG_SCHEMA = "delivery string, flow string, sheet string, status string, rows bigint, bad_inputs string, path string"


def write_ledger_sheets(inputs: L.LedgerInputs, folder: str) -> DataFrame:
    """Writes the four tables of a ledger run; gives sheet and rows.
    The pairs are computed once: the store view is read from the written detail."""
    spark = inputs.orders.sparkSession
    path = write_dataset(L.ledger_detail(inputs, "amount"), dataset_path(folder, "ANALISIS_PWR_PEDYA"))
    detail = read_dataset(spark, path, L.DETAIL_COLUMNS)
    rows = spark.createDataFrame([("ANALISIS_PWR_PEDYA", detail.count())], "sheet string, rows bigint")
    others = {"CUADRE": L.ledger_summary(inputs), "ANALISIS_TIENDA": L.ledger_store_view(detail), "CANCELADAS": L.cancelled_orders(inputs)}
    return write_report(others, folder).unionByName(rows)


def write_tender_sheets(inputs: TD.TenderInputs, folder: str) -> DataFrame:
    """Writes the three tables of a tender run; gives sheet and rows."""
    return write_report(
        {
            "CUADRE": TD.tender_summary(inputs),
            "ANALISIS TIENDA": TD.tender_store_view(TD.tender_detail(inputs)),
            "ORDENES CANCELADAS": TD.tender_cancelled_orders(inputs),
        },
        folder,
    )


@dataclass(frozen=True)
class Flow:
    name: str
    inputs: tuple[str, ...]
    sheets: tuple[str, ...]
    write: Callable[[SparkSession, str, str], DataFrame]


FLOWS = (
    Flow(
        "ledger", LEDGER_INPUTS, ("CUADRE", "ANALISIS_PWR_PEDYA", "ANALISIS_TIENDA", "CANCELADAS"),
        lambda spark, data, out: write_ledger_sheets(L.read_ledger_inputs(spark, data, check=False), out),
    ),
    Flow(
        "tender", TENDER_INPUTS, ("CUADRE", "ANALISIS TIENDA", "ORDENES CANCELADAS"),
        lambda spark, data, out: write_tender_sheets(TD.read_tender_inputs(spark, data, check=False), out),
    ),
)


def reconcile_deliveries(spark: SparkSession, deliveries: Mapping[str, str], out: str) -> DataFrame:
    """Runs both flows over each delivery (name to folder), writing below ``out``.

    Returns the log: per delivery, flow and sheet whether it was ``written`` or
    ``stopped``, the rows written and the inputs that stopped it. An error inside
    a flow is raised after all others have run; that flow is not in the log.
    """
    log, errors = [], []
    for delivery, folder in deliveries.items():
        names = [name for flow in FLOWS for name in flow.inputs]
        usable = {row["table_name"] for row in input_report(spark, folder, names).where("ok").collect()}
        for flow in FLOWS:
            bad = ",".join(name for name in flow.inputs if name not in usable)
            target = dataset_path(dataset_path(out, delivery), flow.name)
            if bad:
                log += [(delivery, flow.name, sheet, "stopped", None, bad, None) for sheet in flow.sheets]
                continue
            try:
                rows = {row["sheet"]: row["rows"] for row in flow.write(spark, folder, target).collect()}
            except Exception as error:
                errors.append(error)
                continue
            log += [(delivery, flow.name, sheet, "written", rows[sheet], "", dataset_path(target, sheet)) for sheet in flow.sheets]
    path = write_dataset(spark.createDataFrame(log, LOG_SCHEMA).coalesce(1), dataset_path(out, "_log"))
    if errors:
        raise ExceptionGroup(f"flows failed; the log of the others is in {path}", errors)
    return spark.read.parquet(path)


def published_sheet(spark: SparkSession, out: str, delivery: str, flow: str, sheet: str) -> DataFrame | None:
    """A sheet of a finished flow; None if the flow was stopped or never finished."""
    log = spark.read.parquet(dataset_path(out, "_log"))
    found = log.where((log["delivery"] == delivery) & (log["flow"] == flow) & (log["sheet"] == sheet) & (log["status"] == "written")).first()
    return spark.read.parquet(found["path"]) if found else None
