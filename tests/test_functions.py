"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillmatch.functions import money, text, timefmt


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_order_ref_takes_text_before_first_semicolon_of_first_line(spark):
    comments = ["5001;a;b", ";a", "note", "x\n5001;app", " 7100 ;app", "5002", None, "9;x\nmore;y"]
    got = values(spark, [(c,) for c in comments], "c string", text.order_ref(F.col("c")))
    assert got == ["5001", "", None, None, " 7100 ", None, None, "9"]


def test_strip_float_suffix_only_at_the_end(spark):
    got = values(spark, [("101.0",), ("1.05",), ("101",), (None,), ("10.0.0",)], "c string",
                 text.strip_float_suffix(F.col("c")))
    assert got == ["101", "1.05", "101", None, "10.0"]


def test_reference_store_and_pieces(spark):
    refs = ["PedidosYa 1033", "PedidosYa 1033 ajuste", "PedidosYa", "PedidosYa  1033", None]
    rows = spark.createDataFrame([(r,) for r in refs], "r string").select(
        text.reference_store(F.col("r")).alias("store"), text.reference_pieces(F.col("r")).alias("n")
    ).collect()
    assert [r.store for r in rows] == ["1033", "1033", None, "", None]
    assert [r.n for r in rows][:4] == [2, 3, 1, 3]


def test_strip_literal_deletes_inside_words_and_keeps_case(spark):
    got = values(spark, [("A Resto B Restore",), ("Plaza resto",), (None,), ("X Resto",)], "c string",
                 text.strip_literal(F.col("c")))
    assert got == ["A Bre", "Plaza resto", None, "X"]


def test_payment_file_store_and_file_stem(spark):
    paths = ["tenders/b00/Café Sur+1.csv", "tenders/b00/Plaza X/Plaza X (2).csv", "tenders/b00/Estación  Vieja.csv"]
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select(
        text.payment_file_store(F.col("p")).alias("store"), text.file_stem(F.col("p")).alias("stem")
    ).collect()
    assert [r.store for r in rows] == ["Café Sur+1", "Plaza X", "Estación  Vieja"]
    assert [r.stem for r in rows] == ["Café Sur+1", "Plaza X (2)", "Estación  Vieja"]


def test_match_key_is_null_when_undated(spark):
    rows = [("1033", dt.date(2025, 1, 2), 3), ("1033", None, 1)]
    got = values(spark, rows, "s string, d date, r bigint", text.match_key(F.col("s"), F.col("d"), F.col("r")))
    assert got == ["1033-2025-01-02-3", None]


def test_parse_amount_lenient_and_strict(spark):
    raw = ["7.25", "-7.25", "N/D", "12", None, "1,5", " 3.00"]
    got = values(spark, [(r,) for r in raw], "a string", money.parse_amount(F.col("a")))
    assert got == [Decimal("7.25"), Decimal("-7.25"), None, Decimal("12.00"), None, None, None]
    ok = values(spark, [("7.25",), (None,)], "a string", money.parse_amount(F.col("a"), strict=True))
    assert ok == [Decimal("7.25"), None]
    with pytest.raises(Exception, match="not a number"):
        values(spark, [("N/D",)], "a string", money.parse_amount(F.col("a"), strict=True))


def test_parse_locale_amount_reads_dots_as_thousands(spark):
    got = values(spark, [("1.234,56",), ("12.50",), ("7,5",), ("abc",), (None,)], "a string",
                 money.parse_locale_amount(F.col("a")))
    assert got == [Decimal("1234.56"), Decimal("1250.00"), Decimal("7.50"), None, None]


def test_classify_variance_bounds(spark):
    raw = [Decimal("-0.21"), Decimal("-0.20"), Decimal("1.00"), Decimal("1.01"), Decimal("0.00")]
    got = values(spark, [(v,) for v in raw], "v decimal(18,2)", money.classify_variance(F.col("v")))
    assert got == ["SOBRANTE", "NA", "NA", "FALTANTE", "NA"]


def test_money_sum_of_only_nulls_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", Decimal("1.10"))], "k string, v decimal(18,2)")
    got = dict(df.groupBy("k").agg(money.money_sum(F.col("v")).alias("s")).collect())
    assert got == {"a": Decimal("0.00"), "b": Decimal("1.10")}


def test_pair_variance_and_whole_units(spark):
    rows = [(Decimal("4.10"), Decimal("1.10")), (None, Decimal("2.50")), (Decimal("-3.70"), None)]
    df = spark.createDataFrame(rows, "p decimal(18,2), f decimal(18,2)").select(
        money.pair_variance(F.col("p"), F.col("f")).alias("v")
    )
    got = df.select("v", money.whole_units(F.col("v")).alias("w")).collect()
    assert [(r.v, r.w) for r in got] == [(Decimal("3.00"), 3), (Decimal("-2.50"), -2), (Decimal("-3.70"), -3)]


def test_parse_timestamp_needs_the_exact_layout(spark):
    raw = ["2025-03-01 10:05:09", "01/03/2025 10:05", "", None, "2025-13-01 10:00:00"]
    got = values(spark, [(r,) for r in raw], "t string",
                 timefmt.parse_timestamp(F.col("t"), timefmt.POS_PAYMENT_FORMAT))
    assert got == [dt.datetime(2025, 3, 1, 10, 5, 9), None, None, None, None]


def test_minutes_between_truncates_toward_zero(spark):
    rows = [
        (dt.datetime(2025, 1, 1, 10, 14, 59), dt.datetime(2025, 1, 1, 10, 0, 0)),
        (dt.datetime(2025, 1, 1, 9, 58, 30), dt.datetime(2025, 1, 1, 10, 0, 0)),
        (None, dt.datetime(2025, 1, 1, 10, 0, 0)),
    ]
    got = values(spark, rows, "a timestamp_ntz, b timestamp_ntz", timefmt.minutes_between(F.col("a"), F.col("b")))
    assert got == [14, -1, 0]


def test_round_money_rounds_half_to_even(spark):
    raw = [Decimal("0.125"), Decimal("0.135"), Decimal("-0.125"), Decimal("2.999")]
    got = values(spark, [(v,) for v in raw], "v decimal(18,3)", money.round_money(F.col("v")))
    assert got == [Decimal("0.12"), Decimal("0.14"), Decimal("-0.12"), Decimal("3.00")]


def test_clock_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks skip 02:00 to 03:00 that night
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 01:50:00' a, timestamp_ntz'2025-03-09 03:10:00' b, timestamp_ntz'2025-03-09 02:30:00' c")
        row = df.select(timefmt.minutes_between(F.col("b"), F.col("a")), timefmt.time_of(F.col("c"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (80, "02:30:00")
