"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding ``slot_entries``, ``shops``,
``holidays``, ``stored_targets`` and ``day_notes`` and returns the job's result as a
DataFrame. Jobs that maintain stored tables write them under the session's shared tables
folder (see :mod:`tillwise.sources.store`) and return what they wrote, read back.

Defaults for the planning date and report periods are parameters of each function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import half_even
from tillwise.operators import calendar as cal
from tillwise.operators import features as feats
from tillwise.operators import forecast as fc
from tillwise.operators import ingest as ing
from tillwise.operators import factor_backtests, notes, quality, rollups, smoothing
from tillwise.operators import reports as rep
from tillwise.operators import summaries as summ
from tillwise.operators import targets as tg
from tillwise.sources import store
from tillwise.streaming import daily_actuals as daily_stream
from tillwise.sources.tables import (
    read_day_notes,
    read_holidays,
    read_shops,
    read_slot_entries,
    read_stored_targets,
)

AS_OF = "2026-07-01"


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_sales(spark: SparkSession, folder: str, between: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Cleaned sales rows of the folder's ``slot_entries``, the input of every sales job.

    The table is stored by month. With ``between``, a first and a last date, only the folders of
    these months are read; rows of other days in them come along.

    The clean table is written once per version of the raw files to the shared tables
    folder and read back from there, so jobs share one ingest, and their scans read many
    evenly sized files instead of re-parsing the raw text in every branch of a plan. A session
    without a shared folder gets the ingest itself, and nothing is stored."""
    if not store.has_tables_root(spark):
        return ing.ingest_sales(read_slot_entries(spark, folder))
    sales = store.derived_table(
        spark, [_path(folder, "slot_entries")], "sales",
        lambda: ing.ingest_by_month(read_slot_entries(spark, folder)), partition_by=["month"])
    if between:
        sales = sales.where(F.col("month").between(*[d.year * 100 + d.month for d in between]))
    return sales.drop("month")


def _targets(spark: SparkSession, folder: str, as_of: str = AS_OF,
             sales: DataFrame | None = None) -> DataFrame:
    sales = load_sales(spark, folder) if sales is None else sales
    return tg.slot_targets(sales, tg.target_calendar(sales, as_of))


# Ingest -------------------------------------------------------------------------------------

def scan_text_table(spark: SparkSession, folder: str) -> DataFrame:
    return ing.scan_text_table(read_slot_entries(spark, folder))


def drop_blanks(spark: SparkSession, folder: str) -> DataFrame:
    return ing.drop_blanks(read_slot_entries(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ing.rename_columns(read_slot_entries(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ing.dedupe_redeliveries(read_slot_entries(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ing.parse_dates(ing.distinct_entries(read_slot_entries(spark, folder).select("entry_id", "Date")))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    return ing.coerce_measures(ing.distinct_entries(
        read_slot_entries(spark, folder).select("entry_id", "order_counts", "cups", "revenues")))


def normalize_slots(spark: SparkSession, folder: str) -> DataFrame:
    return ing.normalize_slots(read_slot_entries(spark, folder))


def slot_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ing.slot_hours(read_slot_entries(spark, folder))


def entry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return ing.entry_quality_report(read_slot_entries(spark, folder))


def ingest_slot_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw rows: write the clean sales table and the quarantine of rows with
    unparseable dates, fail when no row survives, and return the clean table."""
    raw = read_slot_entries(spark, folder)
    root = store.tables_root(spark)
    store.replace_table(ing.quarantine(raw), f"{root}/sales_quarantine")
    path = store.replace_table(ing.ingest_sales(raw), f"{root}/sales",
                               require_rows="slot_entries")
    return spark.read.parquet(path)


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_columns(load_sales(spark, folder))


# Targets ------------------------------------------------------------------------------------

def next_week_dates(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return tg.next_week_dates(load_sales(spark, folder), as_of)


def target_calendar(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return tg.target_calendar(load_sales(spark, folder), as_of)


def seasonal_lag_join(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    sales = load_sales(spark, folder)
    return tg.seasonal_lag_join(sales, tg.target_calendar(sales, as_of))


def slot_grid(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    sales = load_sales(spark, folder)
    return tg.slot_grid(sales, tg.target_calendar(sales, as_of))


def slot_targets(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _targets(spark, folder, as_of)


def targets_for_date(spark: SparkSession, folder: str, target_date: str = "2026-06-22") -> DataFrame:
    return tg.targets_for_date(load_sales(spark, folder), target_date)


def dense_targets(spark: SparkSession, folder: str) -> DataFrame:
    return tg.dense_targets(load_sales(spark, folder))


def daily_targets(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return tg.daily_targets(_targets(spark, folder, as_of))


def scan_targets(spark: SparkSession, folder: str) -> DataFrame:
    return tg.scan_targets(read_stored_targets(spark, folder))


def upsert_targets(spark: SparkSession, folder: str) -> DataFrame:
    return tg.upsert_targets(tg.scan_targets(read_stored_targets(spark, folder)))


def _kept_targets(spark: SparkSession, folder: str, previous: str | None) -> DataFrame:
    """The targets to merge into: the table written at ``previous``, else the stored sheet."""
    if previous is None:
        return tg.scan_targets(read_stored_targets(spark, folder))
    return spark.read.parquet(previous).withColumn("row_no", F.lit(0).cast("long"))


def refresh_targets(spark: SparkSession, folder: str, as_of: str = AS_OF,
                    previous: str | None = None) -> DataFrame:
    """Compute this run's slot targets, upsert them into the stored targets and write the
    merged table as a new version, so a failed run leaves the old one intact.

    ``previous`` names a ``targets`` version that an earlier run wrote; this run then builds on
    it. Without it the run starts from the stored sheet."""
    new = _targets(spark, folder, as_of)
    merged = tg.merge_targets(new, _kept_targets(spark, folder, previous))
    path = store.replace_table(merged, f"{store.tables_root(spark)}/targets")
    return spark.read.parquet(path)


# Summaries ----------------------------------------------------------------------------------

def daily_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return summ.daily_actuals(load_sales(spark, folder))


def join_actual_target(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    sales = load_sales(spark, folder)
    return summ.join_actual_target(summ.daily_actuals(sales),
                                   tg.daily_targets(_targets(spark, folder, as_of, sales)))


def _daily_summary(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    sales = load_sales(spark, folder)
    return summ.daily_summary(sales, _targets(spark, folder, as_of, sales))


def attainment(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _daily_summary(spark, folder, as_of).select(*SERIES, "date", "achieved_pct")


def attainment_band(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return summ.attainment_band(attainment(spark, folder, as_of))


def build_daily_summary(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Write the daily summary table, replacing the previous one, and return it."""
    path = store.replace_table(_daily_summary(spark, folder, as_of),
                               f"{store.tables_root(spark)}/daily_summary")
    return spark.read.parquet(path)


def build_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly summary table, replacing the previous one, and return it."""
    path = store.replace_table(summ.weekly_summary(load_sales(spark, folder)),
                               f"{store.tables_root(spark)}/weekly_summary")
    return spark.read.parquet(path)


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summ.weekly_totals(load_sales(spark, folder))


def cups_per_active_slot(spark: SparkSession, folder: str) -> DataFrame:
    return summ.cups_per_active_slot(load_sales(spark, folder))


def weekly_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return summ.weekly_peak_hour(load_sales(spark, folder))


# Reports ------------------------------------------------------------------------------------

def _holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_holidays(spark, folder)


def week_kpis(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rep.week_kpis(_daily_summary(spark, folder, as_of))


def week_over_week(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rep.week_over_week(rep.week_kpis(_daily_summary(spark, folder, as_of)))


def slot_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return rep.slot_heatmap(load_sales(spark, folder))


def report_labels(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rep.report_labels(_daily_summary(spark, folder, as_of), _holidays(spark, folder))


def week_daily_view(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rep.week_daily_view(_daily_summary(spark, folder, as_of), _holidays(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rep.weekly_trend(load_sales(spark, folder))


def day_card(spark: SparkSession, folder: str) -> DataFrame:
    """The card of each series' latest sales day, from the rows of that day and of those that its
    targets rest on."""
    sales = load_sales(spark, folder)
    last = sales.groupBy(*SERIES).agg(F.max("date").alias("date"))
    needed = last.select(*SERIES, F.explode(F.array("date", *[F.date_sub("date", lag) for lag in tg.LAGS])).alias("date"))
    rows = sales.join(needed, [*SERIES, "date"], "left_semi")
    daily = summ.daily_summary(rows.join(last, [*SERIES, "date"], "left_semi"), tg.slot_targets(rows, last))
    return rep.day_card(daily, _holidays(spark, folder))


def day_slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rep.day_slot_profile(load_sales(spark, folder))


def last_n_rows(spark: SparkSession, folder: str, n: int = 5, as_of: str = AS_OF) -> DataFrame:
    return rep.last_n_rows(_daily_summary(spark, folder, as_of), n)


def latest_period(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rep.latest_period(_daily_summary(spark, folder, as_of))


def slice_period(spark: SparkSession, folder: str, week_start_date: str = "2026-06-15") -> DataFrame:
    first = dt.date.fromisoformat(week_start_date)
    return rep.slice_period(load_sales(spark, folder, (first, first + dt.timedelta(days=6))), first)


def distinct_periods(spark: SparkSession, folder: str) -> DataFrame:
    return rep.distinct_periods(load_sales(spark, folder))


def coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rep.coverage_profile(load_sales(spark, folder))


def daily_peak_slot(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_peak_slot(load_sales(spark, folder))


def tag_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return cal.tag_holidays(summ.daily_actuals(load_sales(spark, folder)), _holidays(spark, folder))


def long_weekend_flags(spark: SparkSession, folder: str) -> DataFrame:
    return cal.long_weekend_flags(load_sales(spark, folder), _holidays(spark, folder))


# Chain rollups, quality and notes -----------------------------------------------------------

def shop_weekly_rollup(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rollups.shop_weekly_rollup(_daily_summary(spark, folder, as_of))


def city_weekly_rollup(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rollups.city_weekly_rollup(shop_weekly_rollup(spark, folder, as_of),
                                      read_shops(spark, folder))


def chain_weekly_leaderboard(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rollups.chain_weekly_leaderboard(shop_weekly_rollup(spark, folder, as_of))


def staffing_needs(spark: SparkSession, folder: str, as_of: str = AS_OF,
                   from_date: str = "2026-07-06") -> DataFrame:
    return rollups.staffing_needs(_targets(spark, folder, as_of), read_shops(spark, folder),
                                  from_date)


def late_entry_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_entry_report(load_sales(spark, folder))


def repeated_slot_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_slot_report(load_sales(spark, folder))


def weather_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    return notes.weather_revenue_profile(summ.daily_actuals(load_sales(spark, folder)),
                                         read_day_notes(spark, folder))


def adjusted_targets(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    sales = load_sales(spark, folder)
    hol = cal.holiday_calendar(_holidays(spark, folder))
    return notes.adjusted_targets(_targets(spark, folder, as_of, sales), summ.daily_actuals(sales),
                                  read_day_notes(spark, folder), hol)


# Features and folds -------------------------------------------------------------------------

def _features(spark: SparkSession, folder: str) -> DataFrame:
    return feats.forecast_features(load_sales(spark, folder), _holidays(spark, folder))


def _ranked_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features with week ranks, stored once per version of the sales and holidays
    files, since every model and fold reads them several times."""
    return store.derived_table(
        spark, [_path(folder, "slot_entries"), _path(folder, "holidays")], "ranked_features",
        lambda: feats.ranked_features(load_sales(spark, folder), _holidays(spark, folder)))


def positive_sales(spark: SparkSession, folder: str) -> DataFrame:
    return feats.positive_sales(load_sales(spark, folder))


def flag_incomplete_days(spark: SparkSession, folder: str) -> DataFrame:
    return feats.flag_incomplete_days(load_sales(spark, folder))


def week_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return feats.week_ordinal(feats.positive_sales(load_sales(spark, folder)))


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    return feats.walk_forward_folds(feats.positive_sales(load_sales(spark, folder)))


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).drop("time")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return feats.holdout_split(_features(spark, folder)).select(
        "entry_id", *SERIES, "week_start", "split")


# Holdout models -----------------------------------------------------------------------------

def _holdout_forecasts(spark: SparkSession, folder: str, how: str) -> DataFrame:
    return fc.last_week_forecasts(_ranked_features(spark, folder), how=how)


def seasonal_mean_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_forecasts(spark, folder, "left").select(
        "entry_id", *SERIES, F.col("revenue").alias("actual"), F.col("bl_forecast").alias("forecast"))


def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_forecasts(spark, folder, "inner").select(
        "entry_id", *SERIES, F.col("revenue").alias("actual"), F.col("lr_forecast").alias("forecast"))


def mape_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fc.holdout_scores(_ranked_features(spark, folder))


def holdout_baseline_linear(spark: SparkSession, folder: str, min_test: int = 10,
                            min_weeks: int = 3) -> DataFrame:
    feat = _ranked_features(spark, folder)
    weeks = feat.groupBy(*SERIES).agg((F.max("week_idx") + 1).alias("_weeks"))
    scores = fc.holdout_scores(feat).join(weeks, list(SERIES), "inner")
    return (scores.where((F.col("n_test") >= min_test) & (F.col("_weeks") >= min_weeks))
            .drop("_weeks"))


# Walk-forward backtest ----------------------------------------------------------------------

def _walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    return fc.walk_forward_predictions(_ranked_features(spark, folder))


def walk_forward_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return fc.rounded_predictions(_walk_forward(spark, folder))


def walk_forward_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fc.walk_forward_scores(_walk_forward(spark, folder))


def daily_forecast_totals(spark: SparkSession, folder: str) -> DataFrame:
    return fc.daily_forecast_totals(walk_forward_predictions(spark, folder))


def attainment_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fc.attainment_vs_forecast(daily_forecast_totals(spark, folder))


# Packed report, text exports and the full refresh -------------------------------------------


MODELS = (("bl_mape", "bl_forecast"), ("lr_mape", "lr_forecast"), ("rf_mape", "rf_forecast"))


def stream_daily_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the streamed daily actuals up to date with every landed row and return them.

    The braces make the path a pattern, which the stream reads alike whether the table is one
    file or a folder of part files."""
    table = daily_stream.run_daily_actuals(spark, f"{folder.rstrip('/')}/{{slot_entries}}.parquet")
    return daily_stream.read_daily_actuals(spark, table)


def daily_summary(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per series and sales date, actual cups and revenue against the day's target, with
    attainment. Only the shared clean sales table is stored, where a shared folder is set."""
    return _daily_summary(spark, folder, as_of)


# Planning and change reports ------------------------------------------------------------------

PLANNING_DATES = ("2026-06-10", "2026-06-17", "2026-06-24", "2026-07-01")
LAST_REFRESH = "2026-06-22"


def weekly_target_runs(spark: SparkSession, folder: str, dates: tuple[str, ...] = PLANNING_DATES,
                       previous: str | None = None) -> DataFrame:
    """Run the target refresh on each of ``dates``, as the shops do every week.

    A run knows only the rows that had landed by its date and merges its targets into the table
    that the run before it wrote, so a failed run leaves that table intact. ``planned_on`` names
    the run that wrote a target last; it is null for targets of the stored sheet. ``previous`` is
    the path of an earlier run's table, to go on from instead of the sheet."""
    sales = load_sales(spark, folder)
    kept = _kept_targets(spark, folder, previous)
    if previous is None:
        kept = kept.withColumn("planned_on", F.lit(None).cast("date"))
    for date in dates:
        merged = tg.merge_targets(tg.planned_targets(sales, date), kept, carry=("planned_on",))
        previous = store.replace_table(merged, f"{store.tables_root(spark)}/planned_targets")
        kept = _kept_targets(spark, folder, previous)
    return kept.select(*tg.TARGET_KEY, "week_num", "target_cups", "target_rev", "planned_on")


def daily_summary_changes(spark: SparkSession, folder: str, since: str = LAST_REFRESH, as_of: str = AS_OF) -> DataFrame:
    """Days of the daily summary that rows landed since a refresh have added or restated."""
    sales = load_sales(spark, folder)
    known = ing.known_before(sales, since)
    return summ.summary_changes(summ.daily_summary(known, _targets(spark, folder, as_of, known)),
                                summ.daily_summary(sales, _targets(spark, folder, as_of, sales)))


def build_external_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of external factors per shop and day, replacing the previous one."""
    factors = notes.external_factors(load_sales(spark, folder), read_day_notes(spark, folder), _holidays(spark, folder))
    return spark.read.parquet(store.replace_table(factors, f"{store.tables_root(spark)}/external_factors"))


def weekly_report(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Write the daily and weekly summaries, then draw up the weekly report from them alone."""
    return rep.weekly_report(build_daily_summary(spark, folder, as_of), build_weekly_summary(spark, folder),
                             _holidays(spark, folder))


# Backtests of factors and trends, gaps and growth ---------------------------------------------

def adjusted_target_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and week, whether holiday and weather factors bring slot targets closer to the
    revenue that came, with factors learned from earlier weeks alone."""
    sales = load_sales(spark, folder)
    factors = factor_backtests.learned_factors(notes.shop_days(summ.daily_actuals(sales)), read_day_notes(spark, folder),
                                               cal.holiday_calendar(_holidays(spark, folder)))
    return factor_backtests.adjusted_target_backtest(
        feats.positive_sales(sales), _targets(spark, folder, sales=sales), factors)


def external_factor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and test week, whether a forecast that knows weather, events and long weekends
    comes closer than one that knows the calendar."""
    external = notes.external_factors(load_sales(spark, folder), read_day_notes(spark, folder), _holidays(spark, folder))
    return factor_backtests.external_factor_backtest(_ranked_features(spark, folder), external)


def smoothed_daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue forecast by exponential smoothing, beside the summed seasonal-mean forecast."""
    return smoothing.smoothed_daily_forecast(_ranked_features(spark, folder), daily_forecast_totals(spark, folder))


def unkeyed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Opening hours that nobody keyed, for the shops to fill in before targets rest on them."""
    return quality.unkeyed_gaps(load_sales(spark, folder), read_shops(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's chain revenue explained from last year's: same, new and lost shops."""
    return rollups.revenue_bridge(summ.daily_actuals(load_sales(spark, folder)))
