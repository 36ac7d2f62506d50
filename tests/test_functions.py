"""Column expressions: strict parsing, blanks, numbers, clocks, rounding, path categories."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import (
    clock_minutes,
    digits_or_null,
    is_blank,
    numeric_or_null,
    round_half_even,
    strict_date,
    strict_timestamp,
)
from tidemark.plans.access import page_category


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_timestamp_accepts_two_layouts_and_real_times_only(spark):
    got = _one(spark, ["2026-02-28T10:11:12", "2026-02-28 10:11:12", "2026-02-29 10:00:00",
                       "2026-02-28 10:00:60", "2026-02-28 24:00:00", "2026-02-28", "INVALID", "",
                       None, "2026/02/28 10:00:00", " 2026-02-28 10:00:00"], strict_timestamp)
    assert got[:2] == [dt.datetime(2026, 2, 28, 10, 11, 12)] * 2
    assert got[2:] == [None] * 9


def test_strict_date(spark):
    got = _one(spark, ["2026-02-28", "2026-02-30", "2026/02/28", "2026-02-28 10:00", ""], strict_date)
    assert got == [dt.date(2026, 2, 28), None, None, None, None]


def test_blank_covers_unicode_white_space(spark):
    got = _one(spark, [None, "", " ", "\t", "　", "  \n", "x", " x "], is_blank)
    assert got == [True] * 6 + [False, False]


def test_numeric_text(spark):
    got = _one(spark, [" 3 ", "2.7", "1e1", "-3", "NaN", "1,200", "¥1200", "abc", "", None, "9999"],
               numeric_or_null)
    assert got == [3.0, 2.7, 10.0, -3.0, None, None, None, None, None, None, 9999.0]


def test_digits_only(spark):
    assert _one(spark, [" 40", "12.5", "n/a", "", "OK", "200"], digits_or_null) == [
        40, None, None, None, None, 200]


def test_clock_minutes(spark):
    assert _one(spark, ["8:05", "17:30", "24:00", "9:5", None], clock_minutes) == [
        485, 1050, None, None, None]


def test_round_half_even_on_scaled_value(spark):
    got = _one(spark, [0.125, 0.135, 2.5, 1.015, -0.125], lambda c: round_half_even(c, 2), "double")
    assert got == [0.12, 0.14, 2.5, 1.01, -0.12]


def test_page_category(spark):
    got = _one(spark, ["/products/123", "/products", "/", "top", None, "/カート/1", "a/b"],
               page_category)
    assert got == ["product", "product", "", None, None, "カート", "b"]
