"""Rows that lack a feature, odd slots and dates, chained target runs; expected values are worked by hand.

All rows are made up for the tests."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from test_models import _feature_rows, _lstsq
from tillwise.functions import parse_mixed_date
from tillwise.operators import features as feats
from tillwise.operators import forecast as fc
from tillwise.operators import notes
from tillwise.operators.reports import slot_heatmap
from tillwise.plans import queries as q
from tillwise.streaming import daily_actuals as stream


def test_linear_fit_leaves_out_rows_without_an_hour(spark):
    feat = _feature_rows(spark).withColumn("hour", F.when(F.col("entry_id") % 7 != 0, F.col("hour")))
    got = fc.linear_forecast(feat).toPandas().set_index("entry_id")
    rows = feat.toPandas()
    for (series, k), test in rows.groupby(["counter", "week_idx"]):
        if k == 0:
            continue
        train = rows[(rows.counter == series) & (rows.week_idx < k)]
        keyed = test[test.hour.notna()]
        expected = _lstsq(train[train.hour.notna()], keyed, list(feats.FEATURES4))
        assert np.allclose(got.loc[keyed.entry_id, "lr_forecast"], expected, rtol=1e-7, atol=1e-6)
        blank = test[test.hour.isna()]
        assert np.allclose(got.loc[blank.entry_id, "lr_forecast"], train.revenue.mean())


def test_heat_map_keeps_half_hour_slots(spark):
    day = dt.date(2026, 6, 1)
    sales = spark.createDataFrame([("S", "K", day, t, 2.0) for t in ("09:30", "10:30", "22:00", "22:30")],
                                  "shop_code string, counter string, date date, time string, cups double")
    assert {r.time for r in slot_heatmap(sales).collect()} == {"10:30", "22:00"}


def test_dates_take_one_or_two_digits(spark):
    texts = ["2026/2/3", "2026-02-03", "2/3/2026", "2026/002/03", "2026/2/003", "002/3/2026", "12026/2/3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_mixed_date("t").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 2, 3)] * 3 + [None] * 4


def test_only_holidays_take_the_holiday_factor(spark):
    days = [dt.date(2026, 6, d) for d in (1, 2, 3)]
    actuals = spark.createDataFrame([("S", "K", d, r) for d, r in zip(days, (100, 100, 400), strict=True)],
                                    "shop_code string, counter string, date date, actual_rev long")
    targets = spark.createDataFrame([("S", "K", d, "10:00", 10, 100) for d in days[1:]],
                                    "shop_code string, counter string, date date, time string, "
                                    "target_cups long, target_rev long")
    none = spark.createDataFrame([], "note_id long, shop_code string, note_date date, weather string")
    holidays = spark.createDataFrame([(days[2],)], "date date")
    rows = {r.date: r for r in notes.adjusted_targets(targets, actuals, none, holidays).collect()}
    # The mean day is 200: the holiday has twice that, and the ordinary day keeps its target.
    assert (rows[days[1]].adjusted_rev, rows[days[2]].adjusted_rev) == (100, 200)


def test_target_runs_build_on_each_other(spark, data_root, tables_dir):
    from tillwise.sources import store
    key = ["shop_code", "counter", "date", "time"]
    folder = f"{data_root}/sf0.001"
    first = q.refresh_targets(spark, folder, "2026-07-01")
    path = store.current_version(spark, f"{tables_dir}/targets")
    second = q.refresh_targets(spark, folder, "2026-07-20", previous=path)
    assert first.join(second, key, "left_anti").count() == 0
    again = q.refresh_targets(spark, folder, "2026-07-01", previous=path)
    assert again.exceptAll(first).count() == 0 and again.count() == first.count()


def test_stream_reads_a_file_or_a_folder_of_files(spark, data_root, tables_dir, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/slot_entries.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "landed" / "slot_entries.parquet"))
    from_folder = q.stream_daily_actuals(spark, str(tmp_path / "landed"))
    from_file = q.stream_daily_actuals(spark, f"{data_root}/sf0.001")
    assert from_folder.count() == from_file.count() > 0
    assert stream.DAILY_COLUMNS == from_folder.columns
    assert from_folder.exceptAll(from_file).count() == 0
