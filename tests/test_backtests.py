"""Smoothed forecasts and external-factor backtests against plain versions, on made-up sales."""

import datetime as dt

import numpy as np
import pytest

from tillwise.operators import factor_backtests, smoothing
from tillwise.operators import features as feats
from tillwise.operators import forecast as fc

MONDAY = dt.date(2026, 3, 2)
WEATHER = ("sun", "rain", None, "fog")


def _weather(day):
    # Fog comes in the last week only, so no earlier week can have learned from it.
    return "fog" if day >= 37 else WEATHER[day * 5 % 3]


def _sales(change_last_week=0.0):
    rows = []
    for counter in ("steady", "wet", "short"):
        for day in range(10 if counter == "short" else 42):
            if day % 11 == 5:
                continue
            for hour in (9, 12, None):
                revenue = 50.0 if counter == "steady" else 40.0 + day % 7 * 3 + (hour or 0) + 30 * (_weather(day) == "rain") + day * day % 13
                rows.append((len(rows), "S1", counter, MONDAY + dt.timedelta(days=day), f"{hour}:00", hour, 1.0,
                             revenue + (change_last_week if day >= 35 else 0)))
    return rows


@pytest.fixture(scope="module")
def feat(spark):
    def build(**changes):
        sales = spark.createDataFrame(_sales(**changes), "entry_id long, shop_code string, counter string, date date, time string, "
                                                         "hour int, cups double, revenue double")
        holidays = spark.createDataFrame([(MONDAY + dt.timedelta(days=d), "made-up feast") for d in (3, 15, 30)], "holiday_date date, name string")
        return feats.with_week_idx(feats.forecast_features(sales, holidays))
    return build


@pytest.fixture(scope="module")
def external(spark):
    rows = [("S1", MONDAY + dt.timedelta(days=d), 0, _weather(d), "fair" if d % 9 == 0 else None, d % 2 or None, None) for d in range(42)]
    return spark.createDataFrame(rows, "shop_code string, date date, is_long_weekend int, weather string, nearby_event string, "
                                       "school_holiday int, special_day string")


def _smoothed(days):
    """One pair of rates at a time, each followed anew for every week."""
    out = {}
    for week in sorted({d[0] for d in days if d[0] >= 2}):
        tries = []
        for a in smoothing.RATES:
            for g in smoothing.RATES:
                level, offsets, squares = days[0][2], [0.0] * 7, 0.0
                for _, date, revenue in [d for d in days if d[0] < week][1:]:
                    error = revenue - level - offsets[date.weekday()]
                    level, squares = level + a * error, squares + error * error
                    offsets[date.weekday()] += g * error
                tries.append((squares, a, g, level, offsets))
        *_, level, offsets = min(tries)
        out |= {d[1]: level + offsets[d[1].weekday()] for d in days if d[0] == week}
    return out


def test_smoothing_follows_level_and_weekday(feat):
    table = feat().cache()
    totals = fc.daily_forecast_totals(fc.rounded_predictions(fc.walk_forward_predictions(table)))
    found = {(r.counter, r.date): r for r in smoothing.smoothed_daily_forecast(table, totals).collect()}
    assert len(found) == totals.count() and {k[0] for k in found} == {"steady", "wet"}
    assert {r.forecast for k, r in found.items() if k[0] == "steady"} == {150.0}
    sums = table.where("counter = 'wet'").groupBy("week_idx", "date").sum("revenue").collect()
    for date, forecast in _smoothed(sorted(tuple(r) for r in sums)).items():
        assert found["wet", date].forecast == pytest.approx(forecast)


def test_factor_model_equals_a_fit_of_each_week(feat, external):
    table = feat().cache()
    found = {(r.counter, r.week_start): r for r in factor_backtests.external_factor_backtest(table, external).collect()}
    assert {k[0] for k in found} == {"steady", "wet"} and len(found) == 8
    rows = [r for r in table.join(factor_backtests.day_factors(external), ["shop_code", "date"]).collect() if r.counter == "wet"]

    def features(r):
        return [r.weekday_num, r.hour, r.is_weekend, r.is_holiday, r.is_long_weekend, r.school_holiday, r.nearby_event,
                r.special_day, *[float(r.weather == w) for w in WEATHER if w]]

    for week in range(2, 6):
        train, test = [r for r in rows if r.week_idx < week], [r for r in rows if r.week_idx == week]
        whole = [r for r in train if r.hour is not None]
        x, y = np.array([features(r) for r in whole], float), np.array([r.revenue for r in whole])
        beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-9)[0]
        guess = [np.mean([t.revenue for t in train]) if r.hour is None else y.mean() + (np.array(features(r), float) - x.mean(0)) @ beta
                 for r in test]
        score = found["wet", test[0].week_start]
        assert score.n_test == len(test)
        assert score.factor_mape == pytest.approx(100 * np.mean([abs(r.revenue - g) / r.revenue for r, g in zip(test, guess)]))
    assert all(r.factor_mape < r.lr_mape for k, r in found.items() if k[0] == "wet" and k[1] < MONDAY + dt.timedelta(days=35))


def test_without_factors_both_models_agree_and_the_past_never_changes(spark, feat, external):
    plain = external.selectExpr("shop_code", "date", "0 is_long_weekend", "'sun' weather", "string(null) nearby_event",
                                "0 school_holiday", "string(null) special_day")
    for r in factor_backtests.external_factor_backtest(feat(), plain).collect():
        assert r.factor_mape == pytest.approx(r.lr_mape, abs=1e-9)
    last = MONDAY + dt.timedelta(days=35)
    before, after = ({(r.counter, r.week_start): (r.lr_mape, r.factor_mape) for r in factor_backtests.external_factor_backtest(
        feat(change_last_week=c), external).collect()} for c in (0.0, 25.0))
    assert all((after[k] == pytest.approx(v)) == (k[1] < last) for k, v in before.items())


def test_factors_come_from_earlier_weeks(spark):
    def day(d):
        return MONDAY + dt.timedelta(days=d)

    days = spark.createDataFrame([("S1", day(0), 100), ("S1", day(1), 300), ("S1", day(8), 200), ("S1", day(9), 50), ("S1", day(15), 1)],
                                 "shop_code string, date date, revenue long")
    notes = spark.createDataFrame([(i, "S1", day(d), w) for i, (d, w) in enumerate(
        [(0, "Rain "), (8, "rain"), (8, "hail"), (15, "rain"), (15, "hail")])], "note_id long, shop_code string, note_date date, weather string")
    feasts = spark.createDataFrame([(day(1),), (day(9),)], "date date")
    found = {r.date: (r.holiday_factor, r.weather_factor) for r in factor_backtests.learned_factors(days, notes, feasts).collect()}
    usual = 650 / 4
    assert found == {day(0): (1.0, 1.0), day(1): (1.0, 1.0), day(8): (1.0, 0.5), day(9): (1.5, 1.0),
                     day(15): (1.0, pytest.approx((150 / usual + 200 / usual) / 2))}
