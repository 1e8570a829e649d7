"""Tables behind the sales dashboard, computed for every series and period at once.

The dashboard shows one week or one day at a time; here each panel is a table over all
periods so any slice is a filter on it. Windows run over per-series aggregates (days or
weeks), never over raw slot rows partitioned by series alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import ratio_half_even, truncate_long, week_start
from tillwise.functions.labels import day_label, day_name, money_k_text, money_text, thousands, week_range
from tillwise.operators.calendar import with_holidays
from tillwise.operators.ranking import rank_by_key_then_id
from tillwise.operators.summaries import attainment_band, weekly_totals

# First and last slot of the heat map, compared as text.
HEATMAP_SLOTS = ("10:00", "22:00")


def week_kpis(daily: DataFrame) -> DataFrame:
    """Per series and week: revenue, cups and target sums, the week's attainment (revenue of
    days without target counts), days, floored daily averages, first and last date and the
    best daily attainment."""
    agg = (daily.withColumn("week_start", week_start("date"))
           .groupBy(*SERIES, "week_start")
           .agg(F.sum("actual_rev").alias("revenue"), F.sum("actual_cups").alias("cups"),
                F.sum("target_rev").alias("target_rev"), F.count(F.lit(1)).alias("n_days"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.max("achieved_pct").alias("best_day_pct")))
    return agg.select(
        *SERIES, "week_start", "revenue", "cups", "target_rev",
        ratio_half_even("revenue", "target_rev").alias("achieved_pct"),
        "n_days",
        F.floor(F.col("revenue") / F.col("n_days")).cast("long").alias("rev_per_day"),
        F.floor(F.col("cups") / F.col("n_days")).cast("long").alias("cups_per_day"),
        "first_date", "last_date", "best_day_pct",
    )


def week_over_week(weekly: DataFrame, value: str = "revenue") -> DataFrame:
    """Per series and week: change of ``value`` from the previous observed week, with
    direction ('down' below 0, otherwise 'up'). The window runs over weekly rows."""
    w = Window.partitionBy(*SERIES).orderBy("week_start")
    prev = weekly.select(*SERIES, "week_start", value).withColumns({
        "prev_week_start": F.lag("week_start").over(w),
        "_prev": F.lag(value).over(w),
    })
    change = F.col(value) - F.col("_prev")
    return prev.select(*SERIES, "week_start", value, "prev_week_start",
                       change.alias("rev_change"),
                       F.when(change < 0, "down").otherwise("up").alias("direction"))


def slot_heatmap(sales: DataFrame, slots=HEATMAP_SLOTS) -> DataFrame:
    """Per series and week: truncated cups for every (slot, day) of the week's slots from
    the first to the last of ``slots`` and the week's sales dates, zero where nothing was keyed.

    The grid pairs slots and days within one series-week: the slot texts of a week and at
    most 7 days."""
    s = sales.withColumn("week_start", week_start("date"))
    cells = (s.where(F.col("time").between(*slots))
             .groupBy(*SERIES, "week_start", "time", "date")
             .agg(F.sum(truncate_long("cups")).alias("cups")))
    week_slots = cells.select(*SERIES, "week_start", "time").distinct()
    week_days = s.select(*SERIES, "week_start", "date").distinct()
    grid = week_slots.join(week_days, [*SERIES, "week_start"], "inner")
    return (grid.join(cells, [*SERIES, "week_start", "time", "date"], "left")
            .select(*SERIES, "week_start", "time", "date",
                    F.coalesce("cups", F.lit(0).cast("long")).alias("cups")))


def report_labels(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Display texts of every daily summary row."""
    tagged = with_holidays(daily, holidays)
    return tagged.select(
        *SERIES, "date",
        day_label("date", "is_holiday").alias("day_label"),
        day_name("date").alias("day_name"),
        week_range(week_start("date")).alias("week_range"),
        money_text("actual_rev").alias("rev_text"),
        money_k_text("actual_rev").alias("rev_k_text"),
    )


def week_daily_view(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """The week view's row per day: label, actual, target (null when 0), attainment, band."""
    tagged = attainment_band(with_holidays(daily, holidays))
    return tagged.select(
        *SERIES, "date", day_label("date", "is_holiday").alias("day_label"), "actual_rev",
        F.when(F.col("target_rev") != 0, F.col("target_rev")).alias("target_rev"),
        "achieved_pct", "band",
    )


def weekly_trend(sales: DataFrame) -> DataFrame:
    """Per series, every week's revenue, in thousands, with the latest week flagged."""
    weekly = weekly_totals(sales)
    latest = weekly.groupBy(*SERIES).agg(F.max("week_start").alias("_latest"))
    return (weekly.join(latest, list(SERIES), "inner")
            .select(*SERIES, "week_start", "actual_rev",
                    thousands("actual_rev").alias("rev_k"),
                    (F.col("week_start") == F.col("_latest")).alias("is_latest")))


def _latest_rows(df: DataFrame, period: str) -> DataFrame:
    """Rows of each series' largest ``period`` value, by a semi join to the per-series max."""
    latest = df.groupBy(*SERIES).agg(F.max(period).alias(period))
    return df.join(latest, [*SERIES, period], "left_semi")


def day_card(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per series, the card for its latest sales day."""
    last = _latest_rows(daily, "date")
    tagged = with_holidays(last, holidays)
    return tagged.select(*SERIES, "date", "actual_rev", "target_rev", "actual_cups",
                         "target_cups", "achieved_pct", day_name("date").alias("day_name"),
                         "holiday_name")


def day_slot_profile(sales: DataFrame) -> DataFrame:
    """Per series, every keyed row of its latest sales day, ranked by slot then entry.

    The rank is computed without gathering a day's rows in one task, so a day keyed far more
    often than others is still spread over the cluster."""
    last = _latest_rows(sales, "date").select(*SERIES, "date", "entry_id", "time", "cups",
                                              "revenue")
    ranked = rank_by_key_then_id(last, [*SERIES, "date"], "time", "entry_id", "slot_rank")
    return ranked.select(*SERIES, "date", "entry_id", "time", "cups", "revenue",
                         F.col("slot_rank").cast("int").alias("slot_rank"))


def last_n_rows(daily: DataFrame, n: int = 5) -> DataFrame:
    """Per series, the daily summary rows of its ``n`` latest dates (a top-n report)."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("date").desc())
    return (daily.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def latest_period(daily: DataFrame) -> DataFrame:
    """Per series, the daily summary rows of its latest week."""
    d = daily.withColumn("week_start", week_start("date"))
    return _latest_rows(d, "week_start").select(*SERIES, "date", "week_start", "actual_rev",
                                               "target_rev", "achieved_pct")


def slice_period(sales: DataFrame, start: str | dt.date, days: int = 7) -> DataFrame:
    """Sales rows dated within ``days`` days from ``start``, across all series."""
    first = dt.date.fromisoformat(start) if isinstance(start, str) else start
    last = first + dt.timedelta(days=days - 1)
    return (sales.where(F.col("date").between(F.lit(first), F.lit(last)))
            .select("entry_id", *SERIES, "date", "time", "cups", "revenue"))


def distinct_periods(sales: DataFrame) -> DataFrame:
    """Per series, each week with sales and its number of distinct sales dates."""
    return (sales.select(*SERIES, week_start("date").alias("week_start"), "date")
            .groupBy(*SERIES, "week_start").agg(F.countDistinct("date").alias("n_dates")))


def coverage_profile(sales: DataFrame, min_days: int = 14, min_weeks: int = 3,
                     min_test_rows: int = 10) -> DataFrame:
    """Per series: rows, days, weeks and date range, with flags for a short history, fewer
    than ``min_weeks`` weeks with positive revenue, and a thin last positive week."""
    # One row per series and day, then one per week: no count of distinct values over sales rows.
    days = (sales.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("revenue") > 0).alias("positive")))
    weeks = days.groupBy(*SERIES, week_start("date").alias("week_start")).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_days"), F.sum("positive").alias("n"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    base = weeks.groupBy(*SERIES).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_days").alias("n_days"),
        F.count(F.lit(1)).alias("n_weeks"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    pos_weeks = weeks.where(F.col("n") > 0)
    pos = pos_weeks.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_pos_weeks"),
        F.max_by("n", "week_start").alias("_last_n"))
    return (base.join(pos, list(SERIES), "left")
            .select(*SERIES, "n_rows", "n_days", "n_weeks", "first_date", "last_date",
                    (F.col("n_days") < min_days).alias("short_history"),
                    (F.coalesce("_pos_weeks", F.lit(0)) < min_weeks).alias("few_weeks"),
                    (F.coalesce("_last_n", F.lit(0)) < min_test_rows).alias("thin_test")))


def daily_peak_slot(sales: DataFrame) -> DataFrame:
    """Per series and date, the keyed row with the most cups; ties go to the smallest slot
    text, then the smallest ``entry_id``. Repeated rows of a slot are not merged."""
    key = F.struct((-F.col("cups")).alias("neg"), F.col("time").alias("t"),
                   F.col("entry_id").alias("e"))
    best = (sales.groupBy(*SERIES, "date")
            .agg(F.min_by(F.struct("time", "cups", "revenue", "entry_id"), key).alias("b")))
    return best.select(*SERIES, "date", "b.time", "b.cups", "b.revenue", "b.entry_id")


def weekly_report(daily: DataFrame, weekly: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per series and week, the report to send out, from the stored daily and weekly summaries:
    results against target, change, peak slot, days in each attainment band, best day (ties to
    the earlier) and the names of the week's holidays in order of date."""
    bands = attainment_band(daily.withColumn("week_start", week_start("date")))
    best = F.min(F.when(F.col("achieved_pct").isNotNull(), F.struct((-F.col("achieved_pct")).alias("neg"), "date")))
    days = bands.groupBy(*SERIES, "week_start").agg(
        *[F.count_if(F.col("band") == band).alias(f"days_{band}") for band in ("met", "near", "missed")],
        best["date"].alias("best_date"))
    kpis = week_kpis(daily)
    change = week_over_week(kpis).select(*SERIES, "week_start", "rev_change")
    names = (holidays.groupBy(week_start("holiday_date").alias("week_start"))
             .agg(F.array_sort(F.collect_set(F.struct("holiday_date", "name"))).alias("_days"))
             .select("week_start", F.array_join("_days.name", " / ").alias("holiday_names")))
    key = [*SERIES, "week_start"]
    return (kpis.join(change, key).join(days, key)
            .join(weekly.select(*key, "avg_cups_per_hour", "peak_hour"), key, "left")
            .join(names, "week_start", "left")
            .select(*key, week_range("week_start").alias("week_range"), "revenue", "cups", "target_rev", "achieved_pct",
                    "rev_change", "avg_cups_per_hour", "peak_hour", "days_met", "days_near", "days_missed", "best_date",
                    F.coalesce("holiday_names", F.lit("")).alias("holiday_names")))
