"""Next week's forecast, chained target runs and restated days, on rows made up here."""

import datetime as dt

import pytest

from tillwise.operators import features as feats
from tillwise.operators import summaries as summ
from tillwise.operators import targets as tg
from tillwise.plans import queries as q

MONDAY = dt.date(2026, 3, 2)
# One holiday a week, always on another weekday.
HOLIDAYS = [MONDAY + dt.timedelta(days=d) for d in (1, 9, 17, 22, 31)]


def _revenue(counter, week, day, hour):
    date = MONDAY + dt.timedelta(days=7 * week + day)
    if counter == "same":
        return 100.0
    if counter == "slots":  # every weekday and hour has its own amount, week after week
        return 100.0 + (day * 37 + hour * 61) % 97
    if counter == "slope":  # a plane, on hours that no earlier week had
        return 50.0 * hour
    return 900.0 if date in HOLIDAYS and hour % 2 else 100.0  # "feast"


@pytest.fixture(scope="module")
def history(spark):
    rows = []
    for counter in ("same", "slots", "slope", "feast"):
        for week in range(4):
            for day in range(7):
                for hour in range(8, 14):
                    at = hour + 3 * week if counter == "slope" else hour
                    rows.append((len(rows), "S1", counter, MONDAY + dt.timedelta(days=7 * week + day), f"{at:02d}:00", at,
                                 1.0, _revenue(counter, week, day, at)))
    rows.append((len(rows), "S1", "same", MONDAY, "late", None, 1.0, 772.0))
    rows += [(len(rows) + i, "S1", "new", MONDAY + dt.timedelta(days=7 * i), "10:00", 10, 1.0, 5.0) for i in range(2)]
    sales = spark.createDataFrame(rows, "entry_id long, shop_code string, counter string, date date, time string, "
                                        "hour int, cups double, revenue double")
    holidays = spark.createDataFrame([(d, "made-up feast") for d in HOLIDAYS], "holiday_date date, name string")
    return feats.with_week_idx(feats.forecast_features(sales, holidays)).cache(), holidays


def test_chained_target_runs_lose_nothing_and_can_be_repeated(spark, data_root, tables_dir):
    folder = f"{data_root}/sf0.001"
    first = q.weekly_target_runs(spark, folder, q.PLANNING_DATES[:2])
    table = q.store.current_version(spark, f"{tables_dir}/planned_targets")
    last = q.weekly_target_runs(spark, folder, q.PLANNING_DATES[2:], previous=table)
    whole = sorted(q.weekly_target_runs(spark, folder).collect(), key=str)
    assert sorted(last.collect(), key=str) == whole
    for kept in (first, q.upsert_targets(spark, folder)):
        assert kept.join(last, tg.TARGET_KEY, "left_anti").count() == 0
    table = q.store.current_version(spark, f"{tables_dir}/planned_targets")
    again = q.weekly_target_runs(spark, folder, q.PLANNING_DATES[-1:], previous=table)
    assert sorted(again.collect(), key=str) == whole


def test_changes_turn_the_old_summary_into_the_new_one(spark, data_root, tables_dir):
    folder = f"{data_root}/sf0.001"
    new = q.daily_summary(spark, folder)
    sales = q.load_sales(spark, folder)
    known = q.ing.known_before(sales, q.LAST_REFRESH)
    old = summ.daily_summary(known, q._targets(spark, folder, sales=known))
    changes = {(r.shop_code, r.counter, r.date): r for r in q.daily_summary_changes(spark, folder).collect()}
    assert {r.change for r in changes.values()} == {"added", "restated"}
    figures = {(r.shop_code, r.counter, r.date): tuple(r[c] for c in summ.FIGURES) for r in old.collect()}
    for key, row in changes.items():
        assert (key in figures) == (row.change == "restated")
        figures[key] = tuple(row[f"new_{c}"] for c in summ.FIGURES)
    assert figures == {(r.shop_code, r.counter, r.date): tuple(r[c] for c in summ.FIGURES) for r in new.collect()}
