"""Seasonal-mean and least-squares forecasts, refitted for every fold, and MAPE scoring.

All rows of a series with the same features in the same week, a *cell*, get the same forecast.
Trees therefore forecast cells, and one table of cells with the forecasts of all models is attached
to the rows once. Without trees there is no need for cells: the two models here are worked out beside
the rows (:func:`with_forecasts`), which are dealt out by series once and stay there.

Both models here are computed from sums, so every fold of every series comes out of one pass:

* The seasonal mean of a weekday and hour is a ratio of sums, which a running window over the
  cells accumulates over earlier weeks.
* Ordinary least squares with an intercept needs only XᵀX, Xᵀy, Σx, Σy and n. These are summed per
  (series, week), accumulated over earlier weeks the same way, and each fold's small system is
  solved in a vectorised pandas function. The features are whole numbers, so the centred scatter
  ``n·XᵀX − ΣxΣxᵀ`` is formed exactly in integers and its pseudo-inverse gives the minimum-norm
  solution when features are constant or collinear.

A cell without rows, such as one of a week still to come, is forecast like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import SERIES
from tillwise.functions import half_even, ratio_half_even, round1
from tillwise.functions.shipping import ship_with_job
from tillwise.functions.spreading import deal_out
from tillwise.operators.features import FEATURES4

ship_with_job(__name__)

EPS = 2.0 ** -52
PINV_RCOND = 1e-13


def _earlier(partition: list[str], order: str = "week_idx"):
    return (Window.partitionBy(*partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))


def feature_cells(feat: DataFrame, features=FEATURES4, label: str = "revenue") -> DataFrame:
    """The cells of ``feat`` (which carries ``week_idx``): number of rows and label sum."""
    # Dealt out by series, as all running sums over the cells are.
    return (deal_out(feat.select(*SERIES, "week_idx", *features, label), *SERIES)
            .groupBy(*SERIES, "week_idx", *features).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy")))


def earlier_means(feat: DataFrame, label: str = "revenue") -> DataFrame:
    """Per (series, week_idx) with rows in earlier weeks: ``earlier_mean``, their mean label."""
    weeks = (feat.groupBy(*SERIES, "week_idx")
             .agg(F.sum(label).alias("_sy"), F.count(F.lit(1)).alias("_n")))
    w = _earlier(list(SERIES))
    return weeks.select(*SERIES, "week_idx", (F.sum("_sy").over(w) / F.sum("_n").over(w)).alias("earlier_mean")) \
        .where(F.col("earlier_mean").isNotNull())


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def training_moments(cells: DataFrame, features=FEATURES4) -> DataFrame:
    """Per (series, week_idx) with rows in earlier weeks: their mean label, and n, Σx, Σxxᵀ (upper
    triangle), Σy and Σxy over them. Feature sums are exact whole numbers. A row with a null
    feature, such as one without an hour, counts for the mean alone."""
    whole = F.lit(True)
    for f in features:
        whole = whole & F.col(f).isNotNull()
    n, y = (F.when(whole, F.col(c)).otherwise(0) for c in ("n", "sy"))
    x = [F.when(whole, F.col(f).cast("long")).otherwise(0) for f in features]
    p = len(features)
    aggs = [F.sum("n").alias("all_n"), F.sum("sy").alias("all_sy"), F.sum(n).alias("n")]
    aggs += [F.sum(n * x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(n * x[i] * x[j]).alias(f"sxx{i}_{j}") for i, j in _pairs(p)]
    aggs += [F.sum(y).alias("sy")]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    weekly = cells.groupBy(*SERIES, "week_idx").agg(*aggs)
    names = [c for c in weekly.columns if c not in (*SERIES, "week_idx")]
    w = _earlier(list(SERIES))
    return (weekly.select(*SERIES, "week_idx", *[F.sum(c).over(w).alias(c) for c in names])
            .where(F.col("all_n") > 0)
            .withColumn("earlier_mean", F.col("all_sy") / F.col("all_n")).drop("all_n", "all_sy"))


def _solve(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    n = pdf["n"].to_numpy(dtype=object)
    sx = np.stack([pdf[f"sx{i}"].to_numpy(dtype=object) for i in range(p)], axis=1)
    sxx = np.empty((len(pdf), p, p), dtype=object)
    for i, j in _pairs(p):
        col = pdf[f"sxx{i}_{j}"].to_numpy(dtype=object)
        sxx[:, i, j] = col
        sxx[:, j, i] = col
    # Centred scatter scaled by n, exact in Python integers.
    scatter = sxx * n[:, None, None] - sx[:, :, None] * sx[:, None, :]
    m = scatter.astype(np.float64)
    sy = pdf["sy"].to_numpy(dtype=np.float64)
    sxy = np.stack([pdf[f"sxy{i}"].to_numpy(dtype=np.float64) for i in range(p)], axis=1)
    nf = n.astype(np.float64)
    rhs = sxy * nf[:, None] - sx.astype(np.float64) * sy[:, None]
    beta = np.einsum("bij,bj->bi", np.linalg.pinv(m, rcond=PINV_RCOND), rhs)
    with np.errstate(invalid="ignore"):
        intercept = (sy - np.einsum("bi,bi->b", beta, sx.astype(np.float64))) / nf
    out = pdf[[*SERIES, "week_idx", "earlier_mean"]].copy()
    out["b0"] = intercept
    for i in range(p):
        out[f"b{i + 1}"] = beta[:, i]
    return out


def linear_coefficients(moments: DataFrame, p: int = len(FEATURES4)) -> DataFrame:
    """Per (series, week_idx): the least-squares intercept ``b0`` and coefficients
    ``b1..bp`` fitted on the earlier weeks' moments (``b0`` is null without rows to fit), and the
    mean label of these weeks."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in SERIES]
        + [T.StructField("week_idx", T.IntegerType()), T.StructField("earlier_mean", T.DoubleType())]
        + [T.StructField(f"b{i}", T.DoubleType()) for i in range(p + 1)])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield _solve(pdf, p)

    return moments.mapInPandas(solve, schema)


def cell_forecasts(cells: DataFrame, features=FEATURES4, last_week: bool = False) -> DataFrame:
    """Forecasts of every cell whose series has rows in earlier weeks, unrounded; with
    ``last_week``, only those of each series' last ranked week.

    ``bl_forecast`` is the mean label of the earlier rows with the same weekday and hour, else of
    all earlier rows (``earlier_mean``). ``lr_forecast`` is the least-squares fit on the earlier
    rows, or their mean for a cell with a null feature; it may be negative."""
    same_slot = (Window.partitionBy(*SERIES, "weekday_num", "hour").orderBy("week_idx")
                 .rangeBetween(Window.unboundedPreceding, -1))
    slots = cells.select(*SERIES, "week_idx", *features, F.sum("sy").over(same_slot).alias("_sum"),
                         F.sum("n").over(same_slot).alias("_n"))
    moments = training_moments(cells, features)
    if last_week:
        slots, moments = _last_weeks(slots), _last_weeks(moments)
    fits = linear_coefficients(moments, len(features))
    linear = F.col("b0")
    for i, f in enumerate(features):
        linear = linear + F.col(f"b{i + 1}") * F.col(f)
    slot_mean = F.when(F.col("hour").isNotNull() & (F.col("_n") > 0), F.col("_sum") / F.col("_n"))
    return slots.join(fits, [*SERIES, "week_idx"]).select(
        *SERIES, "week_idx", *features, "earlier_mean",
        F.coalesce(slot_mean, "earlier_mean").alias("bl_forecast"),
        F.coalesce(linear, "earlier_mean").alias("lr_forecast"))


def _row_moments(feat: DataFrame, features, label: str) -> DataFrame:
    """:func:`training_moments` of rows: each is a cell of one row, and weeks are summed before they
    are shuffled."""
    single = feat.select(*SERIES, "week_idx", *features, F.lit(1).cast("long").alias("n"), F.col(label).alias("sy"))
    return training_moments(single, features)


def with_forecasts(feat: DataFrame, features=FEATURES4, label: str = "revenue") -> DataFrame:
    """Every row of ``feat`` whose series has rows in earlier weeks, with the ``earlier_mean``,
    ``bl_forecast`` and ``lr_forecast`` that :func:`cell_forecasts` gives its cell.

    The fits of a series pass as one list with an entry for each week after the first, so they meet
    the rows by series alone."""
    same_slot = (Window.partitionBy(*SERIES, "weekday_num", "hour").orderBy("week_idx")
                 .rangeBetween(Window.unboundedPreceding, -1))
    rows = deal_out(feat, *SERIES).withColumn("_slot_mean", F.avg(label).over(same_slot))
    fits = deal_out(linear_coefficients(_row_moments(feat, features, label), len(features)), *SERIES, beside=feat)
    lists = fits.groupBy(*SERIES).agg(F.sort_array(F.collect_list(
        F.struct("week_idx", "earlier_mean", *[f"b{i}" for i in range(len(features) + 1)]))).alias("_fits"))
    # Weeks are ranked without gaps, and the first has no fit.
    fit = F.element_at("_fits", F.col("week_idx"))
    linear = fit["b0"]
    for i, f in enumerate(features):
        linear = linear + fit[f"b{i + 1}"] * F.col(f)
    slot_mean = F.when(F.col("hour").isNotNull(), F.col("_slot_mean"))
    return rows.where(F.col("week_idx") > 0).join(lists, list(SERIES)).select(
        *feat.columns, fit["earlier_mean"].alias("earlier_mean"), F.coalesce(slot_mean, fit["earlier_mean"]).alias("bl_forecast"),
        F.coalesce(linear, fit["earlier_mean"]).alias("lr_forecast"))


def last_week_forecasts(feat: DataFrame, features=FEATURES4, label: str = "revenue", how: str = "inner") -> DataFrame:
    """The rows of each series' last ranked week with the forecasts of :func:`with_forecasts`. Only
    sums of the earlier rows are shuffled. Rows of a series' first week are left out, or kept with
    null forecasts when ``how`` is 'left'."""
    weeks = feat.groupBy(*SERIES).agg(F.max("week_idx").alias("_last"))
    slots = (feat.join(F.broadcast(weeks), list(SERIES)).where(F.col("week_idx") < F.col("_last"))
             .groupBy(*SERIES, "weekday_num", "hour").agg(F.avg(label).alias("_slot_mean")))
    fits = linear_coefficients(_last_weeks(_row_moments(feat, features, label)), len(features))
    linear = F.col("b0")
    for i, f in enumerate(features):
        linear = linear + F.col(f"b{i + 1}") * F.col(f)
    # A row without an hour meets no slot, and so has the mean of all earlier rows.
    return (last_fold(feat).join(slots, [*SERIES, "weekday_num", "hour"], "left").join(fits, [*SERIES, "week_idx"], how)
            .select(*feat.columns, F.coalesce("_slot_mean", "earlier_mean").alias("bl_forecast"),
                    F.coalesce(linear, "earlier_mean").alias("lr_forecast")))


def _last_weeks(df: DataFrame) -> DataFrame:
    last = F.max("week_idx").over(Window.partitionBy(*SERIES))
    return df.withColumn("_last", last).where(F.col("week_idx") == F.col("_last")).drop("_last")


def add_model(forecasts: DataFrame, cells: DataFrame, features=FEATURES4) -> DataFrame:
    """Add the last column of ``cells``, another model's forecasts, to a table of cells or rows. A
    cell that the model leaves out, such as one without an hour, gets the mean of earlier rows."""
    value = cells.columns[-1]
    return (forecasts.join(cells, [*SERIES, "week_idx", *features], "left")
            .withColumn(value, F.coalesce(value, "earlier_mean")))


def attach(rows: DataFrame, forecasts: DataFrame, features=FEATURES4, how: str = "inner") -> DataFrame:
    """Give every row the forecasts of its cell. Rows of a series' first week have none: they are
    left out, or kept with nulls when ``how`` is 'left'."""
    keys = [*SERIES, "week_idx", *features]
    cells = forecasts.drop("earlier_mean").withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k).eqNullSafe(F.col(f"_{k}")) if k == "hour" else F.col(k) == F.col(f"_{k}"))
    return rows.join(cells, same, how).drop(*[f"_{k}" for k in keys])


def seasonal_mean_forecast(feat: DataFrame) -> DataFrame:
    """Every row of ``feat`` with ``bl_forecast``, null in a series' first week."""
    return attach(feat, cell_forecasts(feature_cells(feat)), how="left").drop("lr_forecast")


def linear_forecast(feat: DataFrame, features=FEATURES4) -> DataFrame:
    """Rows of ``feat`` whose week has earlier weeks, with ``lr_forecast``."""
    return attach(feat, cell_forecasts(feature_cells(feat, features), features), features).drop("bl_forecast")


def ape(actual: str, forecast: str) -> F.Column:
    """Absolute percentage error of one row, guarded against a zero actual."""
    return F.abs(F.col(actual) - F.col(forecast)) / F.greatest(F.abs(F.col(actual)), F.lit(EPS))


def mape(actual: str, forecast: str) -> F.Column:
    """Mean absolute percentage error in percent, unrounded."""
    return F.avg(ape(actual, forecast)) * 100.0


def last_fold(feat: DataFrame) -> DataFrame:
    """The holdout test rows: each series' rows of its last ranked week."""
    last = feat.groupBy(*SERIES).agg(F.max("week_idx").alias("week_idx"))
    return feat.join(F.broadcast(last), [*SERIES, "week_idx"], "left_semi")


def holdout_scores(feat: DataFrame) -> DataFrame:
    """Per series: holdout MAPE of the seasonal-mean and linear forecasts, the linear gain in
    points, and the better model ('baseline' on a tie). Series without training rows give
    no row."""
    both = last_week_forecasts(feat)
    scores = (both.groupBy(*SERIES)
              .agg(F.count(F.lit(1)).alias("n_test"),
                   mape("revenue", "bl_forecast").alias("baseline_mape"),
                   mape("revenue", "lr_forecast").alias("lr_mape")))
    return scores.select(
        *SERIES, "n_test", "baseline_mape", "lr_mape",
        (F.col("baseline_mape") - F.col("lr_mape")).alias("lr_gain"),
        F.when(F.col("lr_mape") < F.col("baseline_mape"), "lr").otherwise("baseline")
        .alias("best_model"))


def walk_forward_predictions(feat: DataFrame, first_fold: int = 2) -> DataFrame:
    """Every test row of every fold (weeks ranked ``first_fold`` or later) with unrounded
    seasonal-mean and linear forecasts fitted on all earlier weeks."""
    return with_forecasts(feat).where(F.col("week_idx") >= first_fold).drop("earlier_mean")


def rounded_predictions(wf: DataFrame) -> DataFrame:
    """The stored form of walk-forward predictions: forecasts rounded half to even, the forest's
    among them where ``wf`` has them."""
    forest = [half_even("rf_forecast").alias("rf_pred")] if "rf_forecast" in wf.columns else []
    return wf.select(
        "entry_id", *SERIES, "date", "week_start", "time", F.col("revenue").alias("actual"),
        half_even("bl_forecast").alias("baseline_pred"), half_even("lr_forecast").alias("lr_pred"),
        "is_holiday", F.col("week_idx").alias("train_weeks"), *forest)


def walk_forward_scores(wf: DataFrame, models=(("bl_mape", "bl_forecast"),
                                                ("lr_mape", "lr_forecast"))) -> DataFrame:
    """Per series and test week, MAPE of each model's unrounded forecasts to one decimal, and
    per series (``week_start`` null) the mean of the rounded weekly scores to one decimal."""
    names = [name for name, _ in models]
    weekly = (wf.groupBy(*SERIES, "week_start")
              .agg(*[round1(mape("revenue", fc)).alias(name) for name, fc in models]))
    # The weeks of a series pass as one list, so that the backtest behind them runs once.
    means = F.struct(F.lit(None).cast("date").alias("week_start"), *[round1(F.avg(n)).alias(n) for n in names])
    both = weekly.groupBy(*SERIES).agg(F.concat(
        F.collect_list(F.struct("week_start", *names)), F.array(means)).alias("scores"))
    return both.select(*SERIES, F.inline("scores"))


def daily_forecast_totals(pred: DataFrame) -> DataFrame:
    """Per series and date: actual revenue and the summed rounded forecasts."""
    return (pred.groupBy(*SERIES, "date")
            .agg(F.sum("actual").alias("actual"), F.sum("baseline_pred").alias("baseline_total"),
                 F.sum("lr_pred").alias("lr_total")))


def pct_of(actual: str, total: str) -> F.Column:
    """``actual / total * 100`` to one decimal, half to even (exactly for whole actuals);
    null unless the total is above 0."""
    a = F.col(actual)
    exact = ratio_half_even(a.cast("long"), total)
    approx = round1(a / F.col(total) * 100.0)
    return F.when(F.col(total) > 0, F.when(a == F.floor(a), exact).otherwise(approx))


def attainment_vs_forecast(totals: DataFrame) -> DataFrame:
    """Per series and date: actual revenue as a percent of each summed forecast."""
    return totals.select(*SERIES, "date",
                         pct_of("actual", "baseline_total").alias("pct_of_baseline"),
                         pct_of("actual", "lr_total").alias("pct_of_lr"))
