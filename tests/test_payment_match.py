"""Payments matched to orders, against going through all pairs one by one."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tillmatch.plans import payment_match as PM
from tillmatch.plans import tender as TD


def closest_first(inputs):
    """Pairs by the plain rule: all that fit, sorted, each side used once."""
    lines = lambda df: {(r.source_file, r.row_no): r for r in df.collect()}
    payments, orders = lines(TD.platform_tenders(inputs)), lines(TD.active_export_orders(inputs))
    by_store: dict = {}
    for key, o in orders.items():
        by_store.setdefault(o.store, []).append((key, o))
    fits = []
    for pay, p in payments.items():
        for sale, o in by_store.get(p.store, ()):
            if None in (p.ts, o.ts, p.amount, o.amount) or not timedelta(0) <= p.ts - o.ts <= timedelta(minutes=15):
                continue
            if Decimal("-0.20") <= p.amount - o.amount <= Decimal("1.00"):
                fits.append((abs(p.amount - o.amount), p.ts - o.ts, sale, pay))
    sold, paid, pairs = set(), set(), []
    for _, _, sale, pay in sorted(fits):
        if sale not in sold and pay not in paid:
            sold.add(sale)
            paid.add(pay)
            pairs.append((payments[pay].order_id, payments[pay].ts, orders[sale].order_id, orders[sale].ts))
    return sorted(pairs, key=repr), len(payments) - len(paid), len(orders) - len(sold)


def summary(found):
    rows = found.collect()
    pairs = [(r.pos_order_id, r.pos_ts, r.platform_order_id, r.platform_ts) for r in rows if r.outcome == "matched"]
    count = lambda outcome: sum(r.outcome == outcome for r in rows)
    return sorted(pairs, key=repr), count("no_order"), count("no_payment")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_going_through_all_pairs(spark, data_root, folder):
    inputs = TD.read_tender_inputs(spark, f"{data_root}/{folder}", check=False)
    found = summary(PM.match_payments_to_orders(inputs))
    assert found == closest_first(inputs)
    assert found[0]


def test_loading_a_file_again_changes_nothing(spark, data_root):
    inputs = TD.read_tender_inputs(spark, f"{data_root}/odd", check=False)
    twice = TD.TenderInputs(inputs.payments.union(inputs.payments), inputs.export.union(inputs.export))
    assert summary(PM.match_payments_to_orders(twice)) == summary(PM.match_payments_to_orders(inputs))


def test_equal_orders_and_payments_pair_in_file_order(spark, tmp_path):
    """Ties everywhere: six equal orders and four equal payments of one minute."""
    side = "struct<source_file:string,row_no:bigint>"
    edges = spark.createDataFrame(
        [(("p", j), ("o", i), (0, ("o", i), ("p", j))) for i in range(6) for j in range(4)],
        f"payment {side}, order {side}, priority struct<gap:int,order:{side},payment:{side}>",
    )
    kept = PM.closest_pairs(edges, str(tmp_path / "passes"))
    assert sorted((r.order.row_no, r.payment.row_no) for r in kept.collect()) == [(i, i) for i in range(4)]


def test_pairs_name_lines_by_numbers_in_file_order(spark, tmp_path):
    """Numbers stand for files and lines while pairs are compared, and sort as they do."""
    at = datetime(2025, 1, 1, 12)
    rows = [("s", at.date(), at, str(i), Decimal(5), f"file {i % 7}", i) for i in range(50)]
    schema = "store string, day date, ts timestamp_ntz, order_id string, amount decimal(18,2), source_file string, row_no long"
    side = PM._side(spark.createDataFrame(rows + rows[:9], schema), "payment", str(tmp_path))
    assert dict(side.dtypes)["payment"] == "bigint"
    assert [r.order_id for r in side.orderBy("payment").collect()] == [r[3] for r in sorted(rows, key=lambda r: r[5:])]
