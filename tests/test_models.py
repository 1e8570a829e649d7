"""Forecast models on rows built here: exact checks where a value oracle exists, laws where
it does not (tree ensembles)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tillwise.operators import features as feats
from tillwise.operators import forecast as fc


def _feature_rows(spark, n_weeks=6, seed=1, collinear=False):
    """Made-up feature rows for two series: weekday, hour, flags and a revenue label."""
    rng = np.random.default_rng(seed)
    rows, eid = [], 0
    start = dt.date(2026, 1, 5)
    for series in ("K1", "K2"):
        for w in range(n_weeks):
            for day in range(7):
                date = start + dt.timedelta(days=7 * w + day)
                for hour in range(10, 14):
                    eid += 1
                    holiday = 1 if (w == 2 and day == 3) else 0
                    rev = 50 + 10 * hour + 30 * (day >= 5) + 80 * holiday + rng.normal(0, 5)
                    rows.append((eid, "S1", series, date, date - dt.timedelta(days=day), day, hour,
                                 int(day >= 5), holiday if not collinear else int(day >= 5), 0,
                                 float(rev), f"{hour:02d}:00"))
    schema = ("entry_id long, shop_code string, counter string, date date, week_start date, "
              "weekday_num int, hour int, is_weekend int, is_holiday int, is_incomplete_day int, "
              "revenue double, time string")
    return feats.with_week_idx(spark.createDataFrame(rows, schema))


def _lstsq(train: pd.DataFrame, test: pd.DataFrame, features):
    x = train[features].to_numpy(float)
    y = train["revenue"].to_numpy(float)
    xm, ym = x.mean(axis=0), y.mean()
    beta, *_ = np.linalg.lstsq(x - xm, y - ym, rcond=None)
    return ym - beta @ xm + test[features].to_numpy(float) @ beta


@pytest.mark.parametrize("collinear", [False, True])
def test_linear_matches_lstsq_every_fold(spark, collinear):
    feat = _feature_rows(spark, collinear=collinear)
    got = fc.linear_forecast(feat).toPandas()
    pdf = feat.toPandas()
    f4 = list(feats.FEATURES4)
    for (series, k), test in pdf.groupby(["counter", "week_idx"]):
        if k == 0:
            continue
        train = pdf[(pdf.counter == series) & (pdf.week_idx < k)]
        expected = _lstsq(train, test, f4)
        mine = got.set_index("entry_id").loc[test.entry_id, "lr_forecast"].to_numpy()
        assert np.allclose(mine, expected, rtol=1e-7, atol=1e-6)


def test_seasonal_mean_brute_force(spark):
    feat = _feature_rows(spark)
    got = fc.seasonal_mean_forecast(feat).toPandas().set_index("entry_id")
    pdf = feat.toPandas()
    for _, row in pdf.sample(40, random_state=0).iterrows():
        earlier = pdf[(pdf.counter == row.counter) & (pdf.week_idx < row.week_idx)]
        cell = earlier[(earlier.weekday_num == row.weekday_num) & (earlier.hour == row.hour)]
        exp = cell.revenue.mean() if len(cell) else (earlier.revenue.mean() if len(earlier) else None)
        mine = got.loc[row.entry_id, "bl_forecast"]
        assert (exp is None and pd.isna(mine)) or np.isclose(mine, exp)
