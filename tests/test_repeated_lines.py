"""Lines loaded more than once, counted in as many tasks as there are lines for."""

from __future__ import annotations

from tillmatch.plans import quality


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 10)
    table = lambda rows: spark.createDataFrame(rows, "source_file string, row_no long, other int")
    lines = [(f"f{i % 3}", i, i) for i in range(100)]
    tables = {"a": table(lines + lines[:2] + lines[:1]), "b": table([(None, None, 1), (None, None, 2), ("f1", 1, 3)])}
    found = quality.repeated_lines(tables)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "f0", 0, 3), ("a", "f1", 1, 2)] + [("b", None, None, 2)]
    assert found.rdd.getNumPartitions() == 11
