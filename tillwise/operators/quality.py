"""Data-quality reports on landed sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import week_start
from tillwise.functions.spreading import deal_out


def late_entry_report(sales: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per shop and sales week: rows, rows landed more than ``late_after_days`` days after
    their date, and the largest delay in days."""
    delay = F.datediff(F.to_date("loaded_at"), "date")
    return (sales.select("shop_code", week_start("date").alias("week_start"),
                         delay.alias("delay_days"))
            .groupBy("shop_code", "week_start")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.count_if(F.col("delay_days") > late_after_days).alias("n_late"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


def repeated_slot_report(sales: DataFrame) -> DataFrame:
    """Slots keyed more than once under different entries, with the spread of their values. Nearly
    every slot is keyed once, so rows are dealt out before they are grouped."""
    rows = sales.select(*SERIES, "date", "time", "entry_id", "cups", "revenue")
    return (deal_out(rows, *SERIES, "date").groupBy(*SERIES, "date", "time")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.min("cups").alias("min_cups"), F.max("cups").alias("max_cups"),
                 F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"),
                 F.min("entry_id").alias("first_entry_id"),
                 F.max("entry_id").alias("last_entry_id"))
            .where(F.col("n_entries") >= 2))


FULL_HOUR = r"^([01][0-9]|2[0-3]):00$"


def unkeyed_gaps(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Runs of opening hours that nobody keyed, between two that were, over nights and whole days.

    A shop opens every day from its first to its last slot; closed hours are keyed as 0, so they
    are missed like any other. Opening hours are numbered through, day after day: a gap is a jump
    in the numbers of a series' keyed hours. Shops without a usable pair of slots give no rows."""
    opening = shops.where(F.col("first_slot").rlike(FULL_HOUR) & F.col("last_slot").rlike(FULL_HOUR)).select(
        "shop_code", F.substring("first_slot", 1, 2).cast("int").alias("opens"),
        F.substring("last_slot", 1, 2).cast("int").alias("closes")).where(F.col("opens") <= F.col("closes"))
    per_day = F.col("closes") - F.col("opens") + 1
    keyed = (sales.select(*SERIES, "date", "hour").distinct().join(opening, "shop_code")
             .where(F.col("hour").between(F.col("opens"), F.col("closes")))
             .select(*SERIES, "opens", per_day.alias("per_day"),
                     (F.unix_date("date") * per_day + F.col("hour") - F.col("opens")).cast("long").alias("number")))
    before = F.lag("number").over(Window.partitionBy(*SERIES).orderBy("number"))
    gaps = keyed.withColumn("before", before).where(F.col("number") - F.col("before") > 1)

    def slot(number: F.Column, name: str) -> list[F.Column]:
        hour = F.pmod(number, F.col("per_day"))
        day = ((number - hour) / F.col("per_day")).cast("int")
        return [F.date_from_unix_date(day).alias(f"{name}_date"),
                F.format_string("%02d:00", hour + F.col("opens")).alias(f"{name}_time")]

    return gaps.select(*SERIES, *slot(F.col("before") + 1, "from"), *slot(F.col("number") - 1, "to"),
                       (F.col("number") - F.col("before") - 1).alias("n_slots"))
