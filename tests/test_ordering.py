"""Report orders: rows come back sorted by their report keys, nulls last."""

from __future__ import annotations

from tillmatch import jobs


def nulls_last(value):
    return (value is None, value if value is not None else 0)


def assert_sorted(rows, keys):
    seen = [tuple(nulls_last(getattr(r, k)) for k in keys) for r in rows]
    assert seen == sorted(seen)


def test_sort_pairs_orders_by_store_text_day_rank(spark, data_root):
    rows = jobs.sort_pairs(spark, f"{data_root}/odd").collect()
    assert_sorted(rows, ["store", "day", "rank"])
    stores = [r.store for r in rows if r.store is not None]
    assert stores == sorted(stores)  # as text: '1033' before '200'


def test_sort_by_variance_orders_by_store_day_variance_rank(spark, data_root):
    rows = jobs.sort_by_variance(spark, f"{data_root}/odd").collect()
    assert_sorted(rows, ["store", "day", "variance", "rank"])
