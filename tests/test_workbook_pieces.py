"""Pieces of workbooks on their way from the tasks that render them."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from tillmatch.sinks import workbooks


def test_pieces_of_many_days_go_on_together(spark):
    sheet = workbooks.Sheet("S", spark.createDataFrame([("s", 1)], "store string, n int"), "store")
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i // 2) for i in range(200)]
    columns = [["s"] * 200, [0] * 200, days, [0] * 200, [f'{{"store": "s", "n": {i}}}' for i in range(200)]]
    rows = pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["store", "sheet", "day", "part", "cells"])
    found = list(workbooks._renderer([sheet], 50)(iter([rows.slice(0, 101), rows.slice(101)])))
    assert [day for batch in found for day in batch["day"].to_pylist()] == days[::2]
    assert {n for batch in found for n in batch["rows"].to_pylist()} == {2}
    assert len(found) <= 3
