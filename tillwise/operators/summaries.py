"""Daily and weekly summaries of actual sales against targets.

Summaries count cups and revenue truncated toward zero row by row; negatives (refunds) and
repeated slots count. Weeks are keyed by ``week_start``, the Monday on or before the date,
because week labels repeat across years. Every aggregate is a plain ``groupBy`` with
map-side partial aggregation, so a shop with many rows costs only its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import iso_week_label, ratio_half_even, truncate_long, week_start

DAILY_SUMMARY_COLUMNS = [*SERIES, "date", "weekday", "week_num", "target_cups", "target_rev",
                         "actual_cups", "actual_rev", "achieved_pct"]
WEEKLY_SUMMARY_COLUMNS = [*SERIES, "week_start", "week_num", "actual_cups", "actual_rev",
                          "avg_cups_per_hour", "peak_hour"]


def daily_actuals(sales: DataFrame) -> DataFrame:
    """Per series and date: weekday and week label of the day's smallest ``entry_id`` row,
    and the sums of truncated cups and revenue."""
    return (sales.groupBy(*SERIES, "date")
            .agg(F.min(F.struct("entry_id", "weekday", "week_num")).alias("_first"),
                 F.sum(truncate_long("cups")).alias("actual_cups"),
                 F.sum(truncate_long("revenue")).alias("actual_rev"))
            .select(*SERIES, "date", "_first.weekday", "_first.week_num",
                    "actual_cups", "actual_rev"))


def join_actual_target(actuals: DataFrame, day_targets: DataFrame) -> DataFrame:
    """Daily actuals left-joined to daily targets; a missing target is 0. Both sides are
    aggregates on the same key, so the join reuses their partitioning."""
    t = day_targets.select(*SERIES, "date", "target_cups", "target_rev")
    return (actuals.join(t, [*SERIES, "date"], "left")
            .withColumns({
                "target_cups": F.coalesce("target_cups", F.lit(0).cast("long")),
                "target_rev": F.coalesce("target_rev", F.lit(0).cast("long")),
            }))


def attainment(df: DataFrame) -> DataFrame:
    """Add ``achieved_pct``: revenue over target in percent, one decimal, half to even by
    the exact quotient; null unless the target is above 0."""
    return df.withColumn("achieved_pct", ratio_half_even("actual_rev", "target_rev"))


def attainment_band(df: DataFrame, met: float = 100.0, near: float = 80.0) -> DataFrame:
    """Add ``band``: 'met' from ``met``, 'near' from ``near``, otherwise (null too) 'missed'."""
    pct = F.col("achieved_pct")
    return df.withColumn("band", F.when(pct >= met, "met").when(pct >= near, "near")
                         .otherwise("missed"))


def daily_summary(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Per series and sales date: actuals against the day's summed slot targets."""
    joined = join_actual_target(daily_actuals(sales), daily_targets_of(targets))
    return attainment(joined).select(*DAILY_SUMMARY_COLUMNS)


FIGURES = ("actual_cups", "actual_rev", "target_cups", "target_rev")


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days of the daily summary ``new`` that ``old`` lacks ('added') or has with other figures
    ('restated'), with the figures of both. Put into ``old`` by key, they give ``new``."""
    figures = [*FIGURES, "achieved_pct"]
    before = old.select(*SERIES, "date", F.struct(*figures).alias("_old"))
    both = new.select(*SERIES, "date", F.struct(*figures).alias("_new")).join(before, [*SERIES, "date"], "left")
    same = F.lit(True)
    for c in FIGURES:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    return both.where(F.col("_old").isNull() | ~same).select(
        *SERIES, "date", F.when(F.col("_old").isNull(), "added").otherwise("restated").alias("change"),
        *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in figures for side in ("old", "new")])


def daily_targets_of(targets: DataFrame) -> DataFrame:
    return (targets.groupBy(*SERIES, "date")
            .agg(F.sum("target_cups").alias("target_cups"),
                 F.sum("target_rev").alias("target_rev")))


def _slot_week(sales: DataFrame) -> DataFrame:
    """One row per (series, week, slot): truncated sums and slots with cups."""
    cups = truncate_long("cups")
    return (sales.withColumn("week_start", week_start("date"))
            .groupBy(*SERIES, "week_start", "time")
            .agg(F.sum(cups).alias("cups"),
                 F.sum(truncate_long("revenue")).alias("revenue"),
                 F.count_if(cups > 0).alias("active")))


def weekly_totals(sales: DataFrame) -> DataFrame:
    """Per series and week: total truncated cups and revenue."""
    return (sales.withColumn("week_start", week_start("date"))
            .groupBy(*SERIES, "week_start")
            .agg(F.sum(truncate_long("cups")).alias("actual_cups"),
                 F.sum(truncate_long("revenue")).alias("actual_rev")))


def cups_per_active_slot(sales: DataFrame) -> DataFrame:
    """Per series and week: rows with cups above 0, and all cups over that count, one decimal
    half to even (0 when no row sold cups)."""
    cups = truncate_long("cups")
    agg = (sales.withColumn("week_start", week_start("date"))
           .groupBy(*SERIES, "week_start")
           .agg(F.sum(cups).alias("_cups"), F.count_if(cups > 0).alias("active_slots")))
    return agg.select(*SERIES, "week_start", "active_slots",
                      F.coalesce(ratio_half_even("_cups", "active_slots", multiplier=1),
                                 F.lit(0.0)).alias("avg_cups_per_hour"))


def _peak(slot_week: DataFrame) -> F.Column:
    """The slot with the most cups; ties go to the smallest slot text."""
    return F.min(F.when(F.col("time").isNotNull(), F.struct((-F.col("cups")).alias("neg"),
                                                             F.col("time").alias("time"))))


def weekly_peak_hour(sales: DataFrame) -> DataFrame:
    """Per series and week: the slot with the largest summed cups and that sum."""
    sw = _slot_week(sales.where(F.col("time").isNotNull()))
    return (sw.groupBy(*SERIES, "week_start").agg(_peak(sw).alias("_p"))
            .select(*SERIES, "week_start", F.col("_p.time").alias("peak_hour"),
                    (-F.col("_p.neg")).alias("peak_cups")))


def weekly_summary(sales: DataFrame) -> DataFrame:
    """Per series and week: totals, cups per active slot and the peak slot, from one
    (series, week, slot) aggregate."""
    sw = _slot_week(sales)
    agg = (sw.groupBy(*SERIES, "week_start")
           .agg(F.sum("cups").alias("actual_cups"), F.sum("revenue").alias("actual_rev"),
                F.sum("active").alias("_active"), _peak(sw).alias("_p")))
    return agg.select(
        *SERIES, "week_start", iso_week_label("week_start").alias("week_num"),
        "actual_cups", "actual_rev",
        F.coalesce(ratio_half_even("actual_cups", "_active", multiplier=1),
                   F.lit(0.0)).alias("avg_cups_per_hour"),
        F.col("_p.time").alias("peak_hour"),
    )
