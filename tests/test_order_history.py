"""The stored tables of platform orders: laws of their versions, and recovery."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from tillmatch.plans.order_history import OBSERVATION_KEY, STATE_COLUMNS, order_versions, orders_as_of
from tillmatch.plans.upsert import latest_versions
from tillmatch.sources.tables import read_table
from tillmatch.streaming.current_orders import CurrentOrders


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_open_versions_are_the_current_orders(spark, data_root):
    orders = read_table(spark, f"{data_root}/odd", "delivery_orders")
    last = order_versions(orders).where("valid_to is null").select("order_id", *STATE_COLUMNS)
    assert rows(last) == rows(latest_versions(orders).select("order_id", *STATE_COLUMNS))


def test_a_past_report_is_rebuilt(spark, data_root):
    orders = read_table(spark, f"{data_root}/odd", "delivery_orders")
    moment = orders.agg(F.percentile_approx(F.unix_micros(F.col("exported_at").cast("timestamp")), 0.5)).first()[0]
    moment = spark.range(1).select(F.timestamp_micros(F.lit(moment)).cast("timestamp_ntz")).first()[0]
    then = latest_versions(orders.where(F.col("exported_at") <= F.lit(moment).cast("timestamp_ntz")))
    assert rows(orders_as_of(order_versions(orders), moment).select("order_id", *STATE_COLUMNS)) == rows(then.select("order_id", *STATE_COLUMNS))


def test_late_exports_find_their_place(spark, data_root, tmp_path):
    orders = read_table(spark, f"{data_root}/odd", "delivery_orders")
    late = F.crc32("source_file") % 2 == 0
    table = CurrentOrders(spark, str(tmp_path / "history"), block_size=500, keys=OBSERVATION_KEY)
    for number, part in enumerate([orders.where(~late), orders.where(late), orders]):
        table.on_batch(part, number)
    assert rows(order_versions(table.current())) == rows(order_versions(orders))


def test_a_load_stopped_while_writing_loses_no_order(spark, data_root, tmp_path):
    orders = read_table(spark, f"{data_root}/odd", "delivery_orders")
    late = F.crc32("source_file") % 2 == 0
    table = CurrentOrders(spark, str(tmp_path / "orders"), block_size=500)
    table.on_batch(orders.where(~late), 0)
    table.on_batch(orders.where(late), 1)
    # As if the second load had stopped before its blocks were in place.
    written = list((tmp_path / "orders" / "current").glob("id_block=*/batch_id=1"))
    assert written
    for block in written[::2]:
        shutil.rmtree(block)
    table.on_batch(orders.where(late), 1)
    assert rows(table.current()) == rows(latest_versions(orders))
