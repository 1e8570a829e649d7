"""Jobs over all sales rows must not send them through more shuffles than they need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.functions import spreading
from tillwise.operators import features as feats
from tillwise.operators import forecast as fc
from tillwise.operators import ingest as ing
from tillwise.operators import targets as tg

SERIES_ROW = "entry_id long, shop_code string, counter string, date date, time string, hour int, cups double, revenue double"


def _sales(spark):
    start = dt.date(2026, 1, 5)
    rows = [(100 * day + hour, "S1", counter, start + dt.timedelta(day), f"{hour:02d}:00", hour, 1.0, float(day % 5 * hour))
            for counter in ("K1", "K2") for day in range(30) for hour in range(10, 10 + 3 + day % 4)]
    return spark.createDataFrame(rows, SERIES_ROW)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_ingest_by_month_gives_the_sales_rows_from_one_shuffle(spark):
    texts = ["2026/1/31", " 2026-02-01 ", "2/1/2026", "2026/02/30", "0000/1/1", "2026/1-1", "", None]
    raw = spark.createDataFrame(
        [(i, "S1", "K1", text, "Mon", "W05", "9:00", "1", "2", "30", dt.datetime(2026, 2, 2))
         for i, text in enumerate(texts) for _ in range(2)],
        "entry_id long, shop_code string, counter string, Date string, Weekday string, Week_num string, Time string, "
        "order_counts string, cups string, revenues string, loaded_at timestamp_ntz")
    placed = ing.ingest_by_month(raw)
    assert _shuffles(placed) == 1
    assert sorted((r.entry_id, r.month) for r in placed.collect()) == [(0, 202601), (1, 202602), (2, 202602)]
    assert sorted(placed.drop("month").collect()) == sorted(ing.ingest_sales(raw).collect())


def test_ranked_features_are_the_features_with_their_week(spark):
    holidays = spark.createDataFrame([(dt.date(2026, 1, 6), "New shop day")], "holiday_date date, name string")
    expected = feats.with_week_idx(feats.forecast_features(_sales(spark), holidays))
    ranked = feats.ranked_features(_sales(spark), holidays)
    assert sorted(ranked.select(expected.columns).collect()) == sorted(expected.collect())


def test_slot_history_shuffles_sales_once(spark):
    assert _shuffles(tg.slot_history(_sales(spark))) == 1


def test_forecasts_of_the_last_week_are_those_of_all_weeks(spark):
    feat = feats.ranked_features(_sales(spark), spark.createDataFrame([], "holiday_date date, name string"))
    cells = fc.feature_cells(feat)
    every = fc.cell_forecasts(cells)
    last = every.agg(F.max("week_idx")).first()[0]
    assert sorted(fc.cell_forecasts(cells, last_week=True).collect()) == sorted(every.where(F.col("week_idx") == last).collect())


def _close(found, expected):
    assert len(found) == len(expected) > 0
    for one, other in zip(sorted(found), sorted(expected), strict=True):
        assert one[:1] == other[:1] and one[1:] == pytest.approx(other[1:], rel=1e-9)


def test_forecasts_beside_the_rows_are_those_of_their_cells(spark):
    sales = _sales(spark).withColumn("hour", F.when(F.col("entry_id") % 9 > 0, F.col("hour")))
    holidays = spark.createDataFrame([(dt.date(2026, 1, 20), "Shop day")], "holiday_date date, name string")
    feat = feats.ranked_features(sales, holidays)
    expected = fc.attach(feat, fc.cell_forecasts(fc.feature_cells(feat)))
    columns = ["entry_id", "counter", "bl_forecast", "lr_forecast"]

    def values(df):
        return [((r.counter, r.entry_id), r.bl_forecast, r.lr_forecast) for r in df.select(columns).collect()]

    _close(values(fc.with_forecasts(feat)), values(expected))
    last = feat.agg(F.max("week_idx")).first()[0]
    _close(values(fc.last_week_forecasts(feat)), values(expected.where(F.col("week_idx") == last)))


def test_walk_forward_scores_send_the_rows_through_one_shuffle(spark, tmp_path):
    feats.ranked_features(_sales(spark), spark.createDataFrame([], "holiday_date date, name string")).write.parquet(str(tmp_path / "feat"))
    scores = fc.walk_forward_scores(fc.walk_forward_predictions(spark.read.parquet(str(tmp_path / "feat"))))
    # The others carry sums, fits and lists of fits, one row for each week or series.
    assert _shuffles(scores) <= 4


def test_parts_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    _sales(spark).coalesce(1).write.parquet(str(tmp_path / "sales"))
    sales = spark.read.parquet(str(tmp_path / "sales"))
    cores = spark.sparkContext.defaultParallelism
    size = sum(f.stat().st_size for f in (tmp_path / "sales").glob("*.parquet"))
    monkeypatch.setattr(spreading, "PART_BYTES", size // (cores + 2))
    parts = spreading.parts_for(sales)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(10 * parts))
    try:
        assert spreading.deal_out(sales, "shop_code").rdd.getNumPartitions() == parts > cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_stored_sales_keep_the_rows_of_a_series_and_day_together(spark, tmp_path):
    raw = spark.createDataFrame(
        [(i, f"S{i % 7}", "K1", f"2026/01/{i % 5 + 1:02d}", "Mon", "W05", "09:00", "1", "2", "30", dt.datetime(2026, 2, 2))
         for i in range(700)],
        "entry_id long, shop_code string, counter string, Date string, Weekday string, Week_num string, Time string, "
        "order_counts string, cups string, revenues string, loaded_at timestamp_ntz")
    for stored in (ing.ingest_by_month(raw), ing.ingest_sales(raw)):
        days = stored.select("shop_code", "date", F.spark_partition_id().alias("part")).distinct()
        assert days.count() == 35
