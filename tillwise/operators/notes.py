"""External factors from the daily notes: weather, holidays and special days.

Notes are free text keyed per shop and day, sometimes several per day and some stored twice.
They are reduced to one row per (shop, day, factor) before meeting the sales, so the join
carries no more than one row per shop day and factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import half_even, is_weekend, strip_ws
from tillwise.operators.calendar import holiday_calendar, long_weekend_flags


def weather_key(c: str = "weather") -> F.Column:
    """Lower-cased weather text stripped of Unicode white space; null when empty."""
    k = F.lower(strip_ws(c))
    return F.when(k != "", k)


def note_weather(notes: DataFrame) -> DataFrame:
    """Distinct (shop, day, weather key) from notes, one note per ``note_id``."""
    return (notes.dropDuplicates(["note_id"])
            .select("shop_code", F.col("note_date").alias("date"),
                    weather_key().alias("weather_key"))
            .where(F.col("weather_key").isNotNull())
            .distinct())


def shop_days(actuals: DataFrame) -> DataFrame:
    """Daily actual revenue summed over counters per shop and date."""
    return actuals.groupBy("shop_code", "date").agg(F.sum("actual_rev").alias("revenue"))


def weather_revenue_profile(actuals: DataFrame, notes: DataFrame) -> DataFrame:
    """Per weather key: shop days noted with it and their mean revenue."""
    days = shop_days(actuals)
    return (days.join(note_weather(notes), ["shop_code", "date"], "inner")
            .groupBy("weather_key")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("revenue").alias("mean_rev")))


def _factor_table(days_with_key: DataFrame, key: str, overall: DataFrame) -> DataFrame:
    """Per shop and key value: mean revenue on such days over the shop's mean day."""
    per_key = days_with_key.groupBy("shop_code", key).agg(F.avg("revenue").alias("_m"))
    return (per_key.join(overall, "shop_code", "inner")
            .select("shop_code", key,
                    F.when(F.col("_all") > 0, F.col("_m") / F.col("_all")).alias(f"{key}_factor")))


def adjusted_targets(targets: DataFrame, actuals: DataFrame, notes: DataFrame,
                     holiday_dates: DataFrame) -> DataFrame:
    """Slot targets scaled by a holiday factor and a weather factor.

    Each factor is learned per shop from history: mean daily revenue on holidays (or on days
    noted with a weather) over the shop's mean daily revenue. A target date takes the holiday
    factor when it is a holiday, and the mean factor of the weathers noted for it; a factor
    without history is 1. Targets stay whole numbers, rounded half to even."""
    days = shop_days(actuals)
    overall = days.groupBy("shop_code").agg(F.avg("revenue").alias("_all"))
    hol = holiday_dates.select(F.col("date")).distinct().withColumn("is_holiday", F.lit(1))
    days_h = days.join(hol, "date", "left").fillna({"is_holiday": 0})
    hol_factor = _factor_table(days_h, "is_holiday", overall).where(F.col("is_holiday") == 1)
    weather = note_weather(notes)
    w_factor = _factor_table(days.join(weather, ["shop_code", "date"], "inner"),
                             "weather_key", overall)
    day_weather = (weather.join(w_factor, ["shop_code", "weather_key"], "inner")
                   .groupBy("shop_code", "date")
                   .agg(F.avg("weather_key_factor").alias("weather_factor"),
                        F.array_join(F.array_sort(F.collect_set("weather_key")), " / ")
                        .alias("weather")))
    t = (targets.join(hol, "date", "left").fillna({"is_holiday": 0})
         .join(hol_factor, ["shop_code", "is_holiday"], "left")
         .join(day_weather, ["shop_code", "date"], "left"))
    hf = F.coalesce("is_holiday_factor", F.lit(1.0))
    wf = F.coalesce("weather_factor", F.lit(1.0))
    return t.select(
        *SERIES, "date", "time", "target_cups", "target_rev", "is_holiday", "weather",
        hf.alias("holiday_factor"), wf.alias("weather_factor"),
        half_even(F.col("target_cups") * hf * wf).alias("adjusted_cups"),
        half_even(F.col("target_rev") * hf * wf).alias("adjusted_rev"),
    )


LONG_WEEKEND_DAYS = 3


def external_factors(sales: DataFrame, notes: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per shop and day with sales or a note: calendar flags and what the notes say.

    The flags come from the calendar, not from the notes, and days off beyond the days with rows
    count for a long weekend. Each of weather, event, school holiday and special day is the last
    one entered that is not blank, whatever the other cells of its note; the notes themselves are
    joined in the order in which they were entered."""
    def text(c: str) -> F.Column:
        stripped = strip_ws(c)
        return F.when(stripped != "", stripped)

    def last(value: F.Column) -> F.Column:
        return F.max(F.when(value.isNotNull(), F.struct("entered_at", "note_id", value.alias("value"))))["value"]

    by_day = notes.groupBy("shop_code", F.col("note_date").alias("date")).agg(
        last(F.lower(text("weather"))).alias("weather"), last(text("nearby_event")).alias("nearby_event"),
        last(F.col("school_holiday")).alias("school_holiday"), last(text("special_day")).alias("special_day"),
        # Copies of a note are equal and fall together in the set.
        F.array_sort(F.collect_set(F.when(text("note").isNotNull(), F.struct(
            "entered_at", "note_id", text("note").alias("text"))))).alias("_notes"))
    rows = sales.select("shop_code", "date").distinct().join(by_day, ["shop_code", "date"], "full")
    around = F.explode(F.array(F.date_sub("date", LONG_WEEKEND_DAYS - 1), F.date_add("date", LONG_WEEKEND_DAYS - 1)))
    dates = rows.select("date").distinct()
    runs = long_weekend_flags(dates.select(around.alias("date")), holidays, LONG_WEEKEND_DAYS)
    days = (dates.join(runs.select("date", "is_long_weekend"), "date")
            .join(holiday_calendar(holidays).select("date", F.lit(1).alias("is_holiday")), "date", "left"))
    return rows.join(days, "date").select(
        "shop_code", "date", is_weekend("date").alias("is_weekend"), F.coalesce("is_holiday", F.lit(0)).alias("is_holiday"),
        "is_long_weekend", "weather", "nearby_event", "school_holiday", "special_day",
        F.when(F.size("_notes") > 0, F.array_join("_notes.text", "\n")).alias("note"))
