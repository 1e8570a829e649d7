"""A hand-worked eleven-row sheet: targets, summaries, KPIs and the baseline backtest.

The rows cover half-to-even rounding both ways, zero slots, a target with no sale, a tied
peak and the baseline's fallback to the overall mean. Expected values were derived by hand.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators import features as feats
from tillwise.operators import forecast as fc
from tillwise.operators import reports as rep
from tillwise.operators import summaries as summ
from tillwise.operators import targets as tg
from tillwise.operators.ingest import ingest_sales
from tillwise.sources.tables import HOLIDAYS, SLOT_ENTRIES

SHEET = [
    ("2026/02/02", "Mon", "W06", "11:00", "2", "2", "100"),
    ("2026/02/02", "Mon", "W06", "12:00", "4", "5", "303"),
    ("2026/02/07", "Sat", "W06", "12:00", "6", "8", "480"),
    ("2026/02/09", "Mon", "W07", "11:00", "3", "3", "201"),
    ("2026/02/09", "Mon", "W07", "12:00", "0", "0", "0"),
    ("2026/02/14", "Sat", "W07", "12:00", "9", "11", "700"),
    ("2026/02/16", "Mon", "W08", "11:00", "5", "6", "360"),
    ("2026/02/16", "Mon", "W08", "12:00", "5", "6", "400"),
    ("2026/02/16", "Mon", "W08", "13:00", "1", "1", "50"),
    ("2026/02/23", "Mon", "W09", "11:00", "2", "4", "240"),
    ("2026/02/23", "Mon", "W09", "12:00", "0", "0", "0"),
]
AS_OF = "2026-02-25"


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(i + 1, "S1", "K1", *r, dt.datetime(2026, 2, 26, 9, 0)) for i, r in enumerate(SHEET)]
    return ingest_sales(spark.createDataFrame(rows, SLOT_ENTRIES)).cache()


@pytest.fixture(scope="module")
def targets(sales):
    return tg.slot_targets(sales, tg.target_calendar(sales, AS_OF)).cache()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def d(s):
    return dt.date.fromisoformat(s)


def test_slot_targets(targets):
    assert _rows(targets, "date", "week_num", "time", "target_cups", "target_rev") == [
        (d("2026-02-09"), "W07", "11:00", 2, 100), (d("2026-02-09"), "W07", "12:00", 5, 303),
        (d("2026-02-14"), "W07", "12:00", 8, 480), (d("2026-02-16"), "W08", "11:00", 2, 150),
        (d("2026-02-16"), "W08", "12:00", 2, 152), (d("2026-02-23"), "W09", "11:00", 4, 280),
        (d("2026-02-23"), "W09", "12:00", 3, 200), (d("2026-02-23"), "W09", "13:00", 1, 50),
        (d("2026-03-02"), "W10", "11:00", 5, 300), (d("2026-03-02"), "W10", "12:00", 3, 200),
        (d("2026-03-02"), "W10", "13:00", 1, 50),
    ]


def test_daily_summary(sales, targets):
    daily = summ.daily_summary(sales, targets)
    assert _rows(daily, "date", "weekday", "target_cups", "target_rev", "actual_cups",
                 "actual_rev", "achieved_pct") == [
        (d("2026-02-02"), "Mon", 0, 0, 7, 403, None), (d("2026-02-07"), "Sat", 0, 0, 8, 480, None),
        (d("2026-02-09"), "Mon", 7, 403, 3, 201, 49.9), (d("2026-02-14"), "Sat", 8, 480, 11, 700, 145.8),
        (d("2026-02-16"), "Mon", 4, 302, 13, 810, 268.2), (d("2026-02-23"), "Mon", 8, 530, 4, 240, 45.3),
    ]


def test_weekly_summary(sales):
    weekly = summ.weekly_summary(sales)
    assert _rows(weekly, "week_num", "actual_cups", "actual_rev", "avg_cups_per_hour", "peak_hour") == [
        ("W06", 15, 883, 5.0, "12:00"), ("W07", 14, 901, 7.0, "12:00"),
        ("W08", 13, 810, 4.3, "11:00"), ("W09", 4, 240, 4.0, "11:00"),
    ]


def test_week_kpis_and_change(sales, targets):
    kpis = rep.week_kpis(summ.daily_summary(sales, targets))
    assert _rows(kpis, "week_start", "achieved_pct", "n_days", "cups_per_day", "rev_per_day") == [
        (d("2026-02-02"), None, 2, 7, 441), (d("2026-02-09"), 102.0, 2, 7, 450),
        (d("2026-02-16"), 268.2, 1, 13, 810), (d("2026-02-23"), 45.3, 1, 4, 240),
    ]
    wow = rep.week_over_week(kpis)
    assert _rows(wow, "week_start", "rev_change", "direction") == [
        (d("2026-02-02"), None, "up"), (d("2026-02-09"), 18, "up"),
        (d("2026-02-16"), -91, "down"), (d("2026-02-23"), -570, "down"),
    ]


def test_baseline_backtest(spark, sales):
    holidays = spark.createDataFrame([], HOLIDAYS)
    feat = feats.with_week_idx(feats.forecast_features(sales, holidays))
    wf = fc.walk_forward_predictions(feat)
    pred = fc.rounded_predictions(wf)
    assert _rows(pred, "date", "time", "actual", "baseline_pred", "train_weeks") == [
        (d("2026-02-16"), "11:00", 360.0, 150, 2), (d("2026-02-16"), "12:00", 400.0, 303, 2),
        (d("2026-02-16"), "13:00", 50.0, 357, 2), (d("2026-02-23"), "11:00", 240.0, 220, 3),
    ]
    scores = fc.walk_forward_scores(wf)
    assert _rows(scores.withColumn("w", F.coalesce(F.col("week_start").cast("string"), F.lit("all"))),
                 "w", "bl_mape") == [("2026-02-16", 232.0), ("2026-02-23", 8.2), ("all", 120.1)]


def test_dense_targets(sales):
    dense = tg.dense_targets(sales)
    assert dense.count() == 21 * 13
    assert dense.where(F.col("target_cups").isNotNull()).count() == 10
