"""Chain-level rollups: shops, cities, leaderboards and staffing.

Shop attributes come from the ``shops`` dimension, which grows with the chain. It is joined
without a broadcast hint so adaptive execution broadcasts it only when its measured size is
below the session's broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import ratio_half_even, week_start


def shop_weekly_rollup(daily: DataFrame) -> DataFrame:
    """Per shop and week: revenue, cups and target revenue over all counters and days, the
    number of counters with rows, and the attainment of the sums."""
    agg = (daily.withColumn("week_start", week_start("date"))
           .groupBy("shop_code", "week_start")
           .agg(F.sum("actual_rev").alias("revenue"), F.sum("actual_cups").alias("cups"),
                F.sum("target_rev").alias("target_rev"),
                F.countDistinct("counter").alias("n_counters")))
    return agg.withColumn("achieved_pct", ratio_half_even("revenue", "target_rev"))


def city_weekly_rollup(shop_weekly: DataFrame, shops: DataFrame) -> DataFrame:
    """Per city and week: revenue, cups, target revenue, trading shops and attainment; shops
    without a ``shops`` row fall under city null."""
    cities = shops.select("shop_code", "city").dropDuplicates(["shop_code"])
    agg = (shop_weekly.join(cities, "shop_code", "left")
           .groupBy("city", "week_start")
           .agg(F.sum("revenue").alias("revenue"), F.sum("cups").alias("cups"),
                F.sum("target_rev").alias("target_rev"),
                F.countDistinct("shop_code").alias("n_shops")))
    return agg.withColumn("achieved_pct", ratio_half_even("revenue", "target_rev"))


def chain_weekly_leaderboard(shop_weekly: DataFrame, top: int = 10) -> DataFrame:
    """Per week, the ``top`` shops by attainment, then revenue, then shop code.

    A top-k report: the rank window runs over one week's shop rows."""
    w = Window.partitionBy("week_start").orderBy(F.col("achieved_pct").desc(),
                                                 F.col("revenue").desc(), "shop_code")
    ranked = (shop_weekly.where(F.col("achieved_pct").isNotNull())
              .withColumn("rank", F.row_number().over(w).cast("int")))
    return ranked.where(F.col("rank") <= top).select("week_start", "rank", "shop_code",
                                                     "achieved_pct", "revenue")


def staffing_needs(targets: DataFrame, shops: DataFrame, from_date: str | dt.date) -> DataFrame:
    """Staff per shop, date and slot from ``from_date`` on: summed target cups over counters
    divided by the shop's cups per staff hour, rounded up; 0 when no cups are targeted, null
    when the capacity is unknown."""
    start = dt.date.fromisoformat(from_date) if isinstance(from_date, str) else from_date
    cups = (targets.where(F.col("date") >= F.lit(start))
            .groupBy("shop_code", "date", "time")
            .agg(F.sum("target_cups").alias("target_cups")))
    cap = shops.select("shop_code", F.col("cups_per_staff_hour").alias("capacity")) \
        .dropDuplicates(["shop_code"])
    joined = cups.join(cap, "shop_code", "left")
    staff = (F.when(F.col("capacity").isNull() | (F.col("capacity") <= 0), F.lit(None))
             .when(F.col("target_cups") <= 0, F.lit(0))
             .otherwise(F.ceil(F.col("target_cups") / F.col("capacity"))))
    return joined.select("shop_code", "date", "time", "target_cups", "capacity",
                         staff.cast("long").alias("staff"))


YEAR_DAYS = 364


def revenue_bridge(actuals: DataFrame) -> DataFrame:
    """Per week, how the chain's revenue came about from that of the same week last year, 52 weeks
    before: the change in shops that sold in both, plus new shops, minus lost ones.

    Every shop week counts twice, for its own week and as last year's of the week a year later, so
    both meet by grouping instead of a join. Weeks without any sales last year are left out."""
    weeks = (actuals.groupBy("shop_code", week_start("date").alias("week_start"))
             .agg(F.sum("actual_rev").alias("revenue")))
    none = F.lit(None).cast("long")
    both = (weeks.select("shop_code", "week_start", "revenue", none.alias("last_year"))
            .unionByName(weeks.select("shop_code", F.date_add("week_start", YEAR_DAYS).alias("week_start"),
                                      none.alias("revenue"), F.col("revenue").alias("last_year")))
            .groupBy("shop_code", "week_start")
            .agg(F.max("revenue").alias("revenue"), F.max("last_year").alias("last_year")))
    now, then = F.col("revenue").isNotNull(), F.col("last_year").isNotNull()

    def total(where: F.Column, value: str) -> F.Column:
        return F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0))

    return (both.groupBy("week_start").agg(
        total(now, "revenue").alias("revenue"), total(then, "last_year").alias("last_year"),
        F.count_if(now & then).alias("n_same"), F.count_if(now & ~then).alias("n_new"), F.count_if(then & ~now).alias("n_lost"),
        (total(now & then, "revenue") - total(now & then, "last_year")).alias("same_change"),
        total(now & ~then, "revenue").alias("new_revenue"), total(then & ~now, "last_year").alias("lost_revenue"))
        .where((F.col("n_same") + F.col("n_new") > 0) & (F.col("n_same") + F.col("n_lost") > 0))
        .withColumn("same_growth_pct", ratio_half_even("same_change", F.col("last_year") - F.col("lost_revenue"))))
