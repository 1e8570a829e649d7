"""Model inputs and the week structure of backtests.

Models see positive-revenue slot rows with four calendar features (weekday, hour, weekend,
holiday) and, in the holdout comparison, an incomplete-day flag. Weeks with positive rows are
ranked per series (``week_idx``); a fold tests week ``k`` after training on every row of a
week ranked below ``k``. The holdout is the fold of each series' last ranked week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import is_weekend, week_start, weekday_num
from tillwise.functions.spreading import deal_out
from tillwise.operators.calendar import with_holidays

FEATURES4 = ("weekday_num", "hour", "is_weekend", "is_holiday")
FEATURES5 = (*FEATURES4, "is_incomplete_day")
MIN_DAY_ROWS = 5
FIRST_FOLD = 2


def positive_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with revenue above zero, the modelling input."""
    return (sales.where(F.col("revenue") > 0)
            .select("entry_id", *SERIES, "date", "time", "hour", "cups", "revenue"))


def day_row_counts(sales: DataFrame) -> DataFrame:
    """Rows per series-day, zero rows and repeated slots included (a partial aggregate)."""
    return sales.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("day_rows"))


def flag_incomplete_days(sales: DataFrame, min_rows: int = MIN_DAY_ROWS) -> DataFrame:
    """Every sales row with its day's row count and a flag for days with fewer than
    ``min_rows`` rows. The count is aggregated first and joined back, so a day with very many
    rows is split by the adaptive skew join rather than held by one window task."""
    return (sales.select("entry_id", *SERIES, "date")
            .join(day_row_counts(sales), [*SERIES, "date"], "inner")
            .select("entry_id", *SERIES, "date", "day_rows",
                    (F.col("day_rows") < min_rows).cast("int").alias("is_incomplete_day")))


def forecast_features(sales: DataFrame, holidays: DataFrame,
                      min_rows: int = MIN_DAY_ROWS) -> DataFrame:
    """Features of every positive-revenue row; the incomplete-day count is taken before the
    zero rows are dropped."""
    pos = (sales.where(F.col("revenue") > 0)
           .join(day_row_counts(sales), [*SERIES, "date"], "inner")
           .withColumn("is_incomplete_day", (F.col("day_rows") < min_rows).cast("int")))
    return _model_columns(pos, holidays)


def _model_columns(pos: DataFrame, holidays: DataFrame, *more: str) -> DataFrame:
    return with_holidays(pos, holidays).select(
        "entry_id", *SERIES, "date", week_start("date").alias("week_start"),
        weekday_num("date").alias("weekday_num"), "hour", is_weekend("date").alias("is_weekend"),
        "is_holiday", "is_incomplete_day", "revenue", "time", *more,
    )


def ranked_features(sales: DataFrame, holidays: DataFrame, min_rows: int = MIN_DAY_ROWS) -> DataFrame:
    """:func:`forecast_features` with the ``week_idx`` of each row's week. What the rows need of
    their day and week is one table of days, so they are joined once, with the rows of a series in
    one part."""
    weeks = Window.partitionBy(*SERIES).orderBy(week_start("date"))
    counts = (sales.groupBy(*SERIES, "date")
              .agg(F.count(F.lit(1)).alias("day_rows"), F.count_if(F.col("revenue") > 0).alias("_positive")))
    days = (deal_out(counts.where(F.col("_positive") > 0), *SERIES)
            .select(*SERIES, "date", (F.col("day_rows") < min_rows).cast("int").alias("is_incomplete_day"),
                    (F.dense_rank().over(weeks) - 1).cast("int").alias("week_idx")))
    pos = (deal_out(sales.where(F.col("revenue") > 0).select("entry_id", *SERIES, "date", "time", "hour", "revenue"), *SERIES)
           .join(days, [*SERIES, "date"]))
    return _model_columns(pos, holidays, "week_idx")


def week_ordinal(positive: DataFrame) -> DataFrame:
    """Per series, each week with positive rows and its zero-based rank. The rank window runs
    over one row per series-week."""
    weeks = positive.select(*SERIES, week_start("date").alias("week_start")).distinct()
    w = Window.partitionBy(*SERIES).orderBy("week_start")
    return weeks.withColumn("week_idx", (F.dense_rank().over(w) - 1).cast("int"))


def with_week_idx(features: DataFrame) -> DataFrame:
    """Features with the ``week_idx`` of their week."""
    return features.join(week_ordinal(features), [*SERIES, "week_start"], "inner")


def walk_forward_folds(positive: DataFrame, first_fold: int = FIRST_FOLD) -> DataFrame:
    """Per series, each test week ranked ``first_fold`` or later with the number of training
    rows (all earlier ranked weeks) and test rows."""
    per_week = (positive.select(*SERIES, week_start("date").alias("week_start"))
                .groupBy(*SERIES, "week_start").agg(F.count(F.lit(1)).alias("n_test")))
    w = Window.partitionBy(*SERIES).orderBy("week_start")
    ranked = per_week.withColumns({
        "train_weeks": (F.row_number().over(w) - 1).cast("int"),
        "n_train": F.coalesce(F.sum("n_test").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)).cast("long"),
    })
    return (ranked.where(F.col("train_weeks") >= first_fold)
            .select(*SERIES, F.col("week_start").alias("test_week_start"), "train_weeks",
                    "n_train", "n_test"))


def holdout_split(features: DataFrame) -> DataFrame:
    """Per series, rows of the last week with positive sales are 'test', the rest 'train'."""
    last = features.groupBy(*SERIES).agg(F.max("week_start").alias("_last"))
    return (features.join(last, list(SERIES), "inner")
            .withColumn("split", F.when(F.col("week_start") == F.col("_last"), "test")
                        .otherwise("train"))
            .drop("_last"))
