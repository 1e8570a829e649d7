"""Calendar attributes, holidays and runs of days off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import date_key, is_weekend, iso_week_label, week_start, weekday_num


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per holiday date: its distinct names sorted and joined with `` / ``."""
    return (holidays.where(F.col("holiday_date").isNotNull())
            .groupBy(F.col("holiday_date").alias("date"))
            .agg(F.array_join(F.array_sort(F.collect_set("name")), " / ").alias("holiday_name")))


def with_holidays(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` (0/1) and ``holiday_name`` ('' when none) by a left join on date."""
    cal = holiday_calendar(holidays).withColumnRenamed("date", "_hdate")
    joined = df.join(cal, F.col(date_col) == F.col("_hdate"), "left")
    return (joined.withColumns({
        "is_holiday": F.col("_hdate").isNotNull().cast("int"),
        "holiday_name": F.coalesce("holiday_name", F.lit("")),
    }).drop("_hdate"))


def tag_holidays(daily_keys: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every series-day with its holiday flag and name; a date with two names stays one row."""
    keys = daily_keys.select(*SERIES, "date")
    return with_holidays(keys, holidays).select(*SERIES, "date", "is_holiday", "holiday_name")


def calendar_columns(sales: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct sales date."""
    dates = sales.select("date").distinct()
    return dates.select(
        "date",
        weekday_num("date").alias("weekday_num"),
        is_weekend("date").alias("is_weekend"),
        iso_week_label("date").alias("week_num"),
        week_start("date").alias("week_start"),
        date_key("date").alias("date_key"),
    )


def long_weekend_flags(sales: DataFrame, holidays: DataFrame, min_run: int = 3) -> DataFrame:
    """Every date of the sales period with its day-off flag, the length of the run of
    consecutive days off it belongs to, and whether that run is a long weekend.

    The calendar has one row per day of the period, so its size follows the span in days,
    not the data volume; the run numbering is one ordered pass over it."""
    bounds = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = holiday_calendar(holidays).select("date", F.lit(1).alias("_hol"))
    flagged = (days.join(cal, "date", "left")
               .withColumn("is_day_off",
                           ((F.weekday("date") >= 5) | F.col("_hol").isNotNull()).cast("int")))
    off = flagged.where(F.col("is_day_off") == 1)
    island = F.datediff("date", F.lit("1970-01-01")) - F.row_number().over(Window.orderBy("date"))
    runs = (off.withColumn("_island", island)
            .withColumn("run_length",
                        F.count(F.lit(1)).over(Window.partitionBy("_island")).cast("int"))
            .select("date", "run_length"))
    return (flagged.join(runs, "date", "left")
            .select("date", "is_day_off",
                    F.coalesce("run_length", F.lit(0)).alias("run_length"))
            .withColumn("is_long_weekend", (F.col("run_length") >= min_run).cast("int")))
