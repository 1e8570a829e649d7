"""Slot targets: the mean of the same slot one and two weeks earlier.

A target date is every date with sales plus, for series whose data is fresh, the seven days of
next week. Sales are first reduced to one row per (series, date, slot) with sums and counts,
then shifted forward by each lag and matched to target dates by an equi-join on
(series, date): aggregate before join, so the join carries at most one row per slot and day
whatever the number of repeated entries. Date offsets are used rather than ``lag`` because
days can be missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import half_even, iso_week_label, parse_mixed_date, strip_ws
from tillwise.functions.spreading import deal_out
from tillwise.operators.ingest import known_before

LAGS = (7, 14)
FRESH_DAYS = 14
FIXED_SLOTS = tuple(f"{h:02d}:00" for h in range(10, 23))
TARGET_COLUMNS = [*SERIES, "date", "week_num", "time", "target_cups", "target_rev"]
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _date(value: str | dt.date):
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def next_week_dates(sales: DataFrame, as_of: str | dt.date,
                    fresh_days: int = FRESH_DAYS) -> DataFrame:
    """Per fresh series, the seven dates from the first Monday strictly after ``as_of``.

    A series is fresh when ``as_of`` minus its latest sales date is at most ``fresh_days``."""
    asof = _date(as_of)
    last = sales.groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    monday = F.next_day(asof, "Mon")
    return (last.where(F.datediff(asof, "last_date") <= fresh_days)
            .select(*SERIES, F.explode(F.sequence(monday, F.date_add(monday, 6))).alias("date")))


def target_calendar(sales: DataFrame, as_of: str | dt.date,
                    fresh_days: int = FRESH_DAYS) -> DataFrame:
    """Per series, every date with sales plus next week's dates when fresh; no repeats."""
    observed = sales.select(*SERIES, "date")
    return observed.unionByName(next_week_dates(sales, as_of, fresh_days)).distinct()


def seasonal_lag_join(sales: DataFrame, calendar: DataFrame, lags=LAGS) -> DataFrame:
    """Each target date paired with every sales entry of its series dated ``lag`` days
    earlier, for each lag."""
    shifted = sales.select(
        *SERIES, "entry_id", "time", "cups", "revenue",
        F.explode(F.array(*[F.lit(x) for x in lags])).alias("lag_days"), "date",
    ).withColumn("date", F.date_add("date", "lag_days"))
    return (shifted.join(calendar.select(*SERIES, "date"), [*SERIES, "date"], "left_semi")
            .select(*SERIES, "date", "time", "lag_days", "entry_id", "cups", "revenue"))


def slot_grid(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Target dates crossed with the distinct non-null slots of the same series.

    An equi-join on the series key: each series' dates meet only its own slots."""
    slots = sales.where(F.col("time").isNotNull()).select(*SERIES, "time").distinct()
    return calendar.select(*SERIES, "date").distinct().join(slots, list(SERIES), "inner")


def slot_history(sales: DataFrame, lags=LAGS) -> DataFrame:
    """Per (series, target date, slot): sums and count of the sales rows of that slot dated
    each lag earlier, from one pre-aggregated row per (series, date, slot)."""
    # Dealt out by series, which shifting leaves as it is: both sums need no further shuffle.
    per_slot = (deal_out(sales.where(F.col("time").isNotNull()).select(*SERIES, "date", "time", "cups", "revenue"), *SERIES)
                .groupBy(*SERIES, "date", "time")
                .agg(F.sum("cups").alias("cups_sum"), F.sum("revenue").alias("rev_sum"),
                     F.count(F.lit(1)).alias("n")))
    shifted = per_slot.select(
        *SERIES, "time", "cups_sum", "rev_sum", "n",
        F.explode(F.array(*[F.lit(x) for x in lags])).alias("lag_days"), "date",
    ).withColumn("date", F.date_add("date", "lag_days"))
    return (shifted.groupBy(*SERIES, "date", "time")
            .agg(F.sum("cups_sum").alias("cups_sum"), F.sum("rev_sum").alias("rev_sum"),
                 F.sum("n").alias("n")))


def _rounded_means(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "target_cups": half_even(F.col("cups_sum") / F.col("n")),
        "target_rev": half_even(F.col("rev_sum") / F.col("n")),
    })


def slot_targets(sales: DataFrame, calendar: DataFrame, lags=LAGS) -> DataFrame:
    """Per series, target date and slot with history: the rounded mean cups and revenue of
    the slot's rows dated each lag earlier (zeros and repeated entries count)."""
    hist = slot_history(sales, lags).join(calendar.select(*SERIES, "date"),
                                          [*SERIES, "date"], "left_semi")
    return (_rounded_means(hist)
            .withColumn("week_num", iso_week_label("date"))
            .select(*TARGET_COLUMNS))


def targets_for_date(sales: DataFrame, target_date: str | dt.date, slots=FIXED_SLOTS,
                     lags=LAGS) -> DataFrame:
    """For every series with sales, one row per fixed slot on ``target_date``: the rounded
    mean of that slot's rows dated each lag earlier; null without history."""
    day = _date(target_date)
    series = sales.select(*SERIES).distinct()
    grid = series.select(*SERIES, day.alias("date"),
                         F.explode(F.array(*[F.lit(s) for s in slots])).alias("time"))
    lag_dates = [F.date_sub(day, x) for x in lags]
    hist = (sales.where(F.col("date").isin(*lag_dates) & F.col("time").isin(*slots))
            .groupBy(*SERIES, "time")
            .agg(F.sum("cups").alias("cups_sum"), F.sum("revenue").alias("rev_sum"),
                 F.count(F.lit(1)).alias("n")))
    return (_rounded_means(grid.join(hist, [*SERIES, "time"], "left"))
            .select(*SERIES, "date", "time", "target_cups", "target_rev"))


def dense_targets(sales: DataFrame, slots=FIXED_SLOTS, lags=LAGS) -> DataFrame:
    """Per series, every date from a week after its first sale to six days after its last,
    over the fixed slots, with the lag-mean targets (null without history)."""
    bounds = sales.groupBy(*SERIES).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    start, end = F.date_add("lo", 7), F.date_add("hi", 6)
    dates = (bounds.where(start <= end)
             .select(*SERIES, F.explode(F.sequence(start, end)).alias("date")))
    grid = dates.select(*SERIES, "date", F.explode(F.array(*[F.lit(s) for s in slots])).alias("time"))
    hist = slot_history(sales.where(F.col("time").isin(*slots)), lags)
    return (_rounded_means(grid.join(hist, [*SERIES, "date", "time"], "left"))
            .withColumn("week_num", iso_week_label("date"))
            .select(*TARGET_COLUMNS))


def daily_targets(targets: DataFrame) -> DataFrame:
    """Per series and date, the sums of the already rounded slot targets."""
    return (targets.groupBy(*SERIES, "date")
            .agg(F.sum("target_cups").alias("target_cups"),
                 F.sum("target_rev").alias("target_rev")))


def _whole_or_zero(c: str):
    s = strip_ws(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("long")).otherwise(F.lit(0).cast("long"))


def scan_targets(stored: DataFrame) -> DataFrame:
    """Typed stored targets: rows whose date parses as ``yyyy/M/d`` or ``yyyy-M-d``; measures
    read as whole numbers, anything else 0. Repeated keys stay."""
    typed = stored.select(
        "row_no", *SERIES,
        parse_mixed_date("date", forms=("ymd/", "ymd-")).alias("date"),
        "week_num", "time",
        F.coalesce(_whole_or_zero("target_cups"), F.lit(0).cast("long")).alias("target_cups"),
        F.coalesce(_whole_or_zero("target_rev"), F.lit(0).cast("long")).alias("target_rev"),
    )
    return typed.where(F.col("date").isNotNull())


TARGET_KEY = [*SERIES, "date", "time"]


def upsert_targets(scanned: DataFrame) -> DataFrame:
    """One row per slot key: the stored row with the largest ``row_no``."""
    win = (scanned.groupBy(*TARGET_KEY)
           .agg(F.max_by(F.struct("week_num", "target_cups", "target_rev", "row_no"),
                         "row_no").alias("w")))
    return win.select(*TARGET_KEY, "w.week_num", "w.target_cups", "w.target_rev", "w.row_no") \
        .select(*SERIES, "date", "week_num", "time", "target_cups", "target_rev", "row_no")


def merge_targets(new: DataFrame, scanned: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Upsert new targets into stored ones: per key a new target wins, else the stored row
    with the largest ``row_no``; stored keys without a new target are kept. The columns ``carry``
    of both tables come along from the winning row."""
    fresh = new.select(*TARGET_COLUMNS, *carry, F.lit(1).alias("_is_new"),
                       F.lit(None).cast("long").alias("row_no"))
    old = scanned.select(*TARGET_COLUMNS, *carry, F.lit(0).alias("_is_new"), "row_no")
    both = fresh.unionByName(old)
    win = (both.groupBy(*TARGET_KEY)
           .agg(F.max_by(F.struct("week_num", "target_cups", "target_rev", *carry),
                         F.struct("_is_new", "row_no")).alias("w")))
    return win.select(*SERIES, "date", "w.week_num", "time", "w.target_cups", "w.target_rev", *[f"w.{c}" for c in carry])


def planned_targets(sales: DataFrame, planned_on: str | dt.date) -> DataFrame:
    """The slot targets that a run on ``planned_on`` computes from the rows landed before that
    day, with the day as ``planned_on``."""
    known = known_before(sales, planned_on)
    return (slot_targets(known, target_calendar(known, planned_on))
            .withColumn("planned_on", _date(planned_on)))
