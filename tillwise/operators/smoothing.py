"""Exponential smoothing of daily revenue: a level and seven weekday offsets that follow changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions.shipping import ship_with_job
from tillwise.operators.features import FIRST_FOLD

ship_with_job(__name__)

RATES = (0.05, 0.1, 0.2, 0.4)


def _follow(days: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one series' test days. All pairs of rates are followed side by side; each
    week is forecast, from the state before it, by the pair with the least squared error so far."""
    days = days.sort_values("date", ignore_index=True)
    # The first pair with the least error wins a tie: the smaller level rate, then weekday rate.
    level_rate, weekday_rate = (r.ravel() for r in np.meshgrid(RATES, RATES, indexing="ij"))
    level = np.full(len(level_rate), float(days["revenue"].iloc[0]))
    offsets = np.zeros((7, len(level_rate)))
    squares = np.zeros(len(level_rate))
    forecast = np.empty(len(days))
    week = None
    for i, (rank, weekday, revenue) in enumerate(days[["week_idx", "weekday", "revenue"]].itertuples(index=False)):
        if rank != week:
            week, best = rank, int(np.argmin(squares))
            known = level[best] + offsets[:, best]
        forecast[i] = known[weekday]
        if i:
            error = revenue - (level + offsets[weekday])
            level = level + level_rate * error
            offsets[weekday] += weekday_rate * error
            squares += error * error
    return days[[*SERIES, "date"]].assign(forecast=forecast)[days["week_idx"] >= FIRST_FOLD]


def smoothed_daily_forecast(feat: DataFrame, totals: DataFrame) -> DataFrame:
    """The days of ``totals`` (daily sums of the seasonal-mean forecast) with a forecast of the
    day's revenue by exponential smoothing.

    A series passes as one group of its days, one row each, so a group grows with the calendar
    and not with the rows that were keyed."""
    days = (feat.groupBy(*SERIES, "week_idx", "date").agg(F.sum("revenue").alias("revenue"))
            .withColumn("weekday", F.weekday("date")))
    smoothed = days.groupBy(*SERIES).applyInPandas(_follow, "shop_code string, counter string, date date, forecast double")
    return totals.select(*SERIES, "date", "actual", "baseline_total").join(smoothed, [*SERIES, "date"])
