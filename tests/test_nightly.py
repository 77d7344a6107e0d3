"""Gated runs of both flows over made-up deliveries."""

from __future__ import annotations

import pytest

from tillmatch.plans import nightly
from tillmatch.sources.tables import LEDGER_INPUTS, TENDER_INPUTS, table_path


def deliver(spark, source, target, **changed):
    for name in (*LEDGER_INPUTS, *TENDER_INPUTS):
        table = spark.read.parquet(table_path(source, name))
        changed.get(name, lambda t: t)(table).write.parquet(table_path(target, name))
    return target


def test_a_flow_publishes_all_its_sheets_or_none(spark, data_root, tmp_path):
    folder = deliver(spark, f"{data_root}/odd", str(tmp_path / "in"), pos_payments=lambda t: t.limit(0))
    out = str(tmp_path / "out")
    log = {(r["flow"], r["sheet"]): (r["status"], r["bad_inputs"]) for r in nightly.reconcile_deliveries(spark, {"monday": folder}, out).collect()}
    assert {v for (flow, _), v in log.items() if flow == "tender"} == {("stopped", "pos_payments")}
    assert {v for (flow, _), v in log.items() if flow == "ledger"} == {("written", "")} and len(log) == 7
    assert nightly.published_sheet(spark, out, "monday", "ledger", "CUADRE").count() > 0
    assert nightly.published_sheet(spark, out, "monday", "tender", "CUADRE") is None
    assert not (tmp_path / "out" / "monday" / "tender").exists()


def test_an_error_in_one_flow_leaves_the_other(spark, data_root, tmp_path):
    spoil = lambda t: t.selectExpr(*[("'not a number' AS payment_amount" if c == "payment_amount" else c) for c in t.columns])
    folder = deliver(spark, f"{data_root}/odd", str(tmp_path / "in"), pos_payments=spoil)
    out = str(tmp_path / "out")
    with pytest.raises(ExceptionGroup, match="flows failed"):
        nightly.reconcile_deliveries(spark, {"monday": folder}, out)
    assert nightly.published_sheet(spark, out, "monday", "ledger", "CANCELADAS") is not None
    assert nightly.published_sheet(spark, out, "monday", "tender", "CUADRE") is None
