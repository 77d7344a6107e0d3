"""Laws of matching by order id, on the tables with repeated lines and keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillmatch.plans import ledger as L
from tillmatch.plans import order_match as OM


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return L.read_ledger_inputs(spark, f"{data_root}/odd", check=False)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_every_ticket_and_sale_counts_once(inputs):
    found = {r["outcome"]: r["count"] for r in OM.match_by_order_id(inputs).groupBy("outcome").count().collect()}
    tickets = L.completed_tickets(inputs).select("source_file", "row_no").distinct().count()
    orders = OM.latest_versions(inputs.orders).where(OM.is_active(F.col("order_status"))).count()
    assert sum(n for outcome, n in found.items() if outcome != "no_ticket") == tickets
    assert found["matched"] + found["no_ticket"] == orders


def test_causes_add_up_to_the_gap(inputs):
    days = OM.daily_gap_causes(OM.match_by_order_id(inputs))
    causes = sum((F.col(cause) for cause in OM.GAP_CAUSES), F.lit(0))
    assert days.where(F.col("gap") != causes).isEmpty() and not days.isEmpty()


def test_loading_a_file_again_changes_nothing(inputs):
    twice = L.LedgerInputs(inputs.ledger, inputs.directory, inputs.orders.union(inputs.orders), inputs.tickets.union(inputs.tickets))
    assert rows(OM.match_by_order_id(twice)) == rows(OM.match_by_order_id(inputs))
    assert rows(OM.restated_store_days(twice.orders, twice.directory)) == rows(OM.restated_store_days(inputs.orders, inputs.directory))
