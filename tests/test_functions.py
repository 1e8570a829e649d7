"""Per-cell rules: dates, slots, numbers, rounding and labels, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.functions import (
    coerce_number,
    iso_week_label,
    model_hour,
    normalize_slot,
    parse_mixed_date,
    ratio_half_even,
    truncate_long,
    week_start,
)
from tillwise.functions.labels import day_label, money_k_text, money_text, week_range
from tillwise.operators.summaries import attainment_band


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_dates(spark):
    got = one(spark, parse_mixed_date, ["2026/2/3", "2026-02-03", "2/3/2026", " 2026/02/03　",
                                        "2024/02/30", "yesterday", "", None, "12/31/2025"])
    feb3 = dt.date(2026, 2, 3)
    assert got == [feb3, feb3, feb3, feb3, None, None, None, None, dt.date(2025, 12, 31)]


def test_normalize_slots(spark):
    got = one(spark, normalize_slot, ["0.5", "0.4583333333", "9:00", " 16:00 ", "0.4583333333333333",
                                      None, "late"])
    assert got == ["12:00", "11:00", "09:00", "16:00", "11:00", None, "late"]


def test_model_hour_truncates(spark):
    assert one(spark, model_hour, ["0.4583333333", "09:00", " 9:30", "x"]) == [10, 9, 9, None]


def test_coerce_measures(spark):
    values = ["", "  ", None, "abc", "1,200", "12d", "NaN", "12元", "－", "12.7", "-3.5", " 7 "]
    assert one(spark, coerce_number, values) == [0.0] * 9 + [12.7, -3.5, 7.0]
    whole = one(spark, lambda c: truncate_long(coerce_number(c)), ["12.7", "-3.5"])
    assert whole == [12, -3]


def test_digits_at_both_ends_do_not_make_a_number(spark):
    values = ["1e5", "0x1", "1_0", "1 2", "1\x012", "1-2", "007", "9" * 25]
    assert one(spark, coerce_number, values) == [0.0] * 6 + [7.0, 1e25]


@pytest.mark.parametrize("num,den,pct", [
    (201, 403, 49.9), (1, 8, 12.5), (3, 8, 37.5), (1, 16, 6.2), (3, 16, 18.8),
    (-40, 100, -40.0), (5, 0, None), (0, 7, 0.0), (1, 2000, 0.0), (3, 2000, 0.2),
])
def test_percent_is_half_even_on_the_exact_quotient(spark, num, den, pct):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(ratio_half_even("a", "b")).first()[0] == pct


def test_calendar(spark):
    dates = [dt.date(2025, 12, 29), dt.date(2025, 12, 22), dt.date(2026, 7, 8)]
    df = spark.createDataFrame([(x,) for x in dates], "d date")
    rows = df.select(iso_week_label("d"), week_start("d")).collect()
    assert [tuple(r) for r in rows] == [("W01", dt.date(2025, 12, 29)), ("W52", dt.date(2025, 12, 22)),
                                        ("W28", dt.date(2026, 7, 6))]


def test_bands(spark):
    df = spark.createDataFrame([(100.0,), (80.0,), (79.9,), (None,)], "achieved_pct double")
    assert [r.band for r in attainment_band(df).collect()] == ["met", "near", "missed", "missed"]


def test_labels(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, 14), 1, 1234), (dt.date(2026, 2, 16), 0, -40),
                                (dt.date(2026, 2, 17), 0, 2500)], "d date, h int, rev long")
    rows = df.select(day_label("d", "h"), week_range(week_start("d")), money_text("rev"),
                     money_k_text("rev")).collect()
    assert [tuple(r) for r in rows] == [
        ("02/14(Sat) ★", "02/09–02/15", "$1,234", "$1K"),
        ("02/16(Mon)", "02/16–02/22", "$-40", "$0K"),
        ("02/17(Tue)", "02/16–02/22", "$2,500", "$2K"),
    ]
