"""Backtests of external factors: do holidays, weather and events bring targets and forecasts
closer to the revenue that came?

Whatever a week is judged by comes from the weeks before it. Only the test day's own factors are
taken as known, since a forecast for the day would have been at hand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import round1, week_start
from tillwise.functions.shipping import ship_with_job
from tillwise.functions.spreading import deal_out
from tillwise.operators.features import FEATURES4, FIRST_FOLD
from tillwise.operators.forecast import PINV_RCOND, mape, with_forecasts
from tillwise.operators.notes import note_weather

ship_with_job(__name__)


def learned_factors(shop_days: DataFrame, notes: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Per shop and sales date that is a holiday or has noted weather, ``holiday_factor`` and
    ``weather_factor`` as they were known before the date's week.

    A factor is the mean revenue of the shop's earlier days of that kind over that of all its
    earlier days. Several weathers of a day are averaged; without such days a factor is 1.
    ``shop_days`` has one row per shop and date with its ``revenue``."""
    days = shop_days.withColumn("week_start", week_start("date"))
    weather = note_weather(notes).withColumnRenamed("weather_key", "weather")
    # A day has one row for being a holiday, with null weather, and one for each weather.
    marked = (days.join(holiday_dates.select("date").distinct(), "date")
              .withColumn("weather", F.lit(None).cast("string"))
              .unionByName(days.join(weather, ["shop_code", "date"])))

    def earlier_mean(rows: DataFrame, name: str, *kind: str) -> DataFrame:
        weeks = rows.groupBy("shop_code", *kind, "week_start").agg(F.sum("revenue").alias("sum"), F.count("*").alias("n"))
        before = (Window.partitionBy("shop_code", *kind).orderBy("week_start")
                  .rowsBetween(Window.unboundedPreceding, -1))
        return weeks.select("shop_code", *kind, "week_start", (F.sum("sum").over(before) / F.sum("n").over(before)).alias(name))

    kinds = earlier_mean(marked, "like_this", "weather").withColumnsRenamed(
        {"shop_code": "_shop", "week_start": "_week", "weather": "_weather"})
    same = ((F.col("shop_code") == F.col("_shop")) & (F.col("week_start") == F.col("_week"))
            & F.col("weather").eqNullSafe(F.col("_weather")))
    factor = F.when(F.col("usual") > 0, F.col("like_this") / F.col("usual"))
    return (marked.join(kinds, same).join(earlier_mean(days, "usual"), ["shop_code", "week_start"])
            .groupBy("shop_code", "date").agg(
                F.coalesce(F.avg(F.when(F.col("weather").isNull(), factor)), F.lit(1.0)).alias("holiday_factor"),
                F.coalesce(F.avg(F.when(F.col("weather").isNotNull(), factor)), F.lit(1.0)).alias("weather_factor")))


def adjusted_target_backtest(positive: DataFrame, targets: DataFrame, factors: DataFrame) -> DataFrame:
    """Per series and week, the MAPE of slot targets as they are and scaled by the day's factors,
    over the rows with positive revenue that have a target, and what the scaling gained."""
    rows = (positive.join(targets.select(*SERIES, "date", "time", "target_rev"), [*SERIES, "date", "time"])
            .join(factors, ["shop_code", "date"], "left"))
    scale = F.coalesce("holiday_factor", F.lit(1.0)) * F.coalesce("weather_factor", F.lit(1.0))
    return (rows.withColumns({"week_start": week_start("date"), "adjusted": F.col("target_rev") * scale})
            .groupBy(*SERIES, "week_start")
            .agg(F.count("*").alias("n_test"), mape("revenue", "target_rev").alias("target_mape"),
                 mape("revenue", "adjusted").alias("adjusted_mape"))
            .withColumn("gain", round1(F.col("target_mape") - F.col("adjusted_mape"))))


# What a model with external factors knows of a day, besides one feature for each weather.
DAY_FACTORS = ("is_long_weekend", "school_holiday", "nearby_event", "special_day")


def day_factors(external: DataFrame) -> DataFrame:
    """The external factors of a shop's day as features of 0 and 1, and its weather as text."""
    return external.select(
        "shop_code", "date", "is_long_weekend", F.coalesce((F.col("school_holiday") == 1).cast("int"), F.lit(0)).alias("school_holiday"),
        F.col("nearby_event").isNotNull().cast("int").alias("nearby_event"),
        F.col("special_day").isNotNull().cast("int").alias("special_day"), "weather")


def _fit_series(cells: pd.DataFrame) -> pd.DataFrame:
    """Least-squares forecasts of one series' cells, each week fitted on the weeks before it."""
    cells = cells.sort_values("week_idx", ignore_index=True)
    # A weather that the earlier weeks lack is constant there, and so gets no weight.
    x = np.hstack([cells[[*FEATURES4, *DAY_FACTORS]].to_numpy(np.float64), pd.get_dummies(cells["weather"]).to_numpy(np.float64)])
    whole = ~np.isnan(x).any(axis=1)
    x[~whole] = 0
    n, sy = cells["n"].to_numpy(np.float64), cells["sy"].to_numpy(np.float64)
    weeks, first = np.unique(cells["week_idx"], return_index=True)

    def before(values: np.ndarray) -> np.ndarray:
        """Sums over all weeks before each week but the first."""
        return np.cumsum(np.add.reduceat(values, first), axis=0)[:-1]

    n_fit, sy_fit = before(n * whole), before(sy * whole)
    sx, sxy = before(x * n[:, None]), before(x * sy[:, None])
    sxx = np.cumsum([x[a:b].T @ (x[a:b] * n[a:b, None]) for a, b in zip(first, first[1:], strict=False)], axis=0)
    # Features and counts are whole numbers, so the scatter is exact and constants have none.
    scatter = sxx * n_fit[:, None, None] - sx[:, :, None] * sx[:, None, :]
    beta = np.einsum("wij,wj->wi", np.linalg.pinv(scatter, rcond=PINV_RCOND, hermitian=True),
                     sxy * n_fit[:, None] - sx * sy_fit[:, None])
    mean = before(sy) / before(n)
    fold = np.searchsorted(weeks, cells["week_idx"]) - 1
    tested = (cells["week_idx"] >= FIRST_FOLD).to_numpy()
    at, x, whole = fold[tested], x[tested], whole[tested] & (n_fit[fold[tested]] > 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        intercept = (sy_fit - np.einsum("wi,wi->w", beta, sx)) / n_fit
    fitted = intercept[at] + np.einsum("ci,ci->c", beta[at], x)
    return cells.loc[tested, [*SERIES, "date", "hour"]].assign(factor_forecast=np.where(whole, fitted, mean[at]))


def _fit(hours: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    cells = hours.merge(days.drop(columns=[f"_{c}" for c in SERIES]), left_on="date", right_on="_date")
    if cells["week_idx"].nunique() <= FIRST_FOLD:
        return cells.iloc[:0][[*SERIES, "date", "hour"]].assign(factor_forecast=0.0)
    return _fit_series(cells)


def external_factor_backtest(feat: DataFrame, external: DataFrame) -> DataFrame:
    """Per series and test week, the MAPE of the least-squares forecast on calendar features and
    of one that also knows long weekends, school holidays, events, special days and the weather.

    Rows are first reduced to one per series, day and hour, so a series' group grows with its
    opening hours only. Its days' factors come as a second group, so that the hours stay where they
    were summed. ``external`` has one row for every shop day with sales."""
    hours = (deal_out(feat.select(*SERIES, "week_idx", "date", *FEATURES4, "revenue"), *SERIES)
             .groupBy(*SERIES, "week_idx", "date", *FEATURES4)
             .agg(F.count("*").alias("n"), F.sum("revenue").alias("sy")))
    days = (feat.select(*SERIES, "date").distinct().join(day_factors(external), ["shop_code", "date"])
            .withColumnsRenamed({c: f"_{c}" for c in (*SERIES, "date")}))
    fitted = hours.groupBy(*SERIES).cogroup(days.groupBy(*[f"_{c}" for c in SERIES])).applyInPandas(
        _fit, "shop_code string, counter string, date date, hour int, factor_forecast double")
    fitted = fitted.withColumnsRenamed({c: f"_{c}" for c in (*SERIES, "date", "hour")})
    rows = with_forecasts(feat).where(F.col("week_idx") >= FIRST_FOLD)
    same = F.col("hour").eqNullSafe(F.col("_hour"))
    for key in (*SERIES, "date"):
        same = same & (F.col(key) == F.col(f"_{key}"))
    return (rows.join(fitted, same).groupBy(*SERIES, "week_start")
            .agg(F.count("*").alias("n_test"), mape("revenue", "lr_forecast").alias("lr_mape"),
                 mape("revenue", "factor_forecast").alias("factor_mape")))
