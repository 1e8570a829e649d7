"""Stored tables, the target upsert, the packed report round trip and streaming restarts."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tillwise.plans import queries as q
from tillwise.sources import store
from tillwise.streaming import daily_actuals
from tillwise.streaming.daily_actuals import read_daily_actuals, run_daily_actuals


def test_replace_keeps_old_version_until_new_one_is_complete(spark, tables_dir):
    table = f"{tables_dir}/t"
    store.replace_table(spark.range(3), table)
    assert store.read_stored(spark, table).count() == 3
    broken = spark.range(5).withColumn("x", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        store.replace_table(broken, table)
    assert store.read_stored(spark, table).count() == 3
    store.replace_table(spark.range(7), table)
    assert store.read_stored(spark, table).count() == 7


def test_empty_required_table_is_not_committed(spark, tables_dir):
    table = f"{tables_dir}/t"
    store.replace_table(spark.range(4), table, require_rows="numbers")
    with pytest.raises(store.EmptyTableError):
        store.replace_table(spark.range(4).where("id > 10"), table, require_rows="numbers")
    assert store.read_stored(spark, table).count() == 4


def test_refresh_targets_is_idempotent_and_keeps_stored_keys(spark, data_root, tables_dir):
    folder = f"{data_root}/sf0.001"
    first = q.refresh_targets(spark, folder)
    second = q.refresh_targets(spark, folder)
    assert sorted(first.collect()) == sorted(second.collect())
    key = ["shop_code", "counter", "date", "time"]
    stored = q.upsert_targets(spark, folder).select(*key)
    assert stored.join(first, key, "left_anti").count() == 0
    assert first.groupBy(*key).count().where("count > 1").count() == 0


def _land(rows, path):
    table = pa.Table.from_pylist(rows, schema=pa.schema([
        ("entry_id", pa.int64()), ("shop_code", pa.string()), ("counter", pa.string()),
        ("Date", pa.string()), ("Weekday", pa.string()), ("Week_num", pa.string()),
        ("Time", pa.string()), ("order_counts", pa.string()), ("cups", pa.string()),
        ("revenues", pa.string()), ("loaded_at", pa.timestamp("us"))]))
    pq.write_table(table, path)


def test_stream_restart_gives_batch_result(spark, tmp_path, tables_dir):
    # The landing folder is named like the table, so the batch job reads the same rows.
    landing = tmp_path / "slot_entries.parquet"
    landing.mkdir()
    at = dt.datetime(2026, 3, 1, 21, 0)
    # Made-up sheet rows; entry 2 is delivered again in the second file, entry 5 has a bad date.
    first = [dict(entry_id=1, shop_code="S1", counter="K1", Date="2026/02/02", Weekday="Mon",
                  Week_num="W06", Time="11:00", order_counts="1", cups="2.7", revenues="100",
                  loaded_at=at),
             dict(entry_id=2, shop_code="S1", counter="K1", Date="2026-02-02", Weekday="Mon",
                  Week_num="W06", Time="12:00", order_counts="1", cups="3", revenues="-40",
                  loaded_at=at)]
    second = [first[1],
              dict(entry_id=3, shop_code="S1", counter="K1", Date="2/2/2026", Weekday="Mon",
                   Week_num="W06", Time="0.5", order_counts="1", cups="1,200", revenues="55",
                   loaded_at=at + dt.timedelta(days=30)),
              dict(entry_id=5, shop_code="S1", counter="K2", Date="2026/02/30", Weekday="",
                   Week_num="", Time="12:00", order_counts="1", cups="1", revenues="5",
                   loaded_at=at)]
    _land(first, landing / "part-1.parquet")
    table = run_daily_actuals(spark, str(landing))
    assert read_daily_actuals(spark, table).count() == 1
    _land(second, landing / "part-2.parquet")
    table = run_daily_actuals(spark, str(landing))
    got = [tuple(r) for r in read_daily_actuals(spark, table).collect()]
    assert got == [("S1", "K1", dt.date(2026, 2, 2), 5, 115, 3, at + dt.timedelta(days=30))]
    run_daily_actuals(spark, str(landing))
    assert [tuple(r) for r in read_daily_actuals(spark, table).collect()] == got
    batch = q.daily_actuals(spark, str(tmp_path)).select(
        "shop_code", "counter", "date", "actual_cups", "actual_rev").collect()
    assert [tuple(r) for r in batch] == [g[:5] for g in got]


def test_many_small_batches_leave_few_slices_to_read(spark, tmp_path, tables_dir, monkeypatch):
    monkeypatch.setattr(daily_actuals, "EPOCHS_PER_WHOLE", 2)
    landing = tmp_path / "slot_entries.parquet"
    landing.mkdir()
    for n in range(5):
        # Made-up sheet rows: one new day per file, and one day that every file adds to.
        _land([dict(entry_id=2 * n + i, shop_code="S1", counter="K1", Date=f"2026/02/{day:02}", Weekday="",
                    Week_num="", Time="11:00", order_counts="1", cups="2", revenues="10",
                    loaded_at=dt.datetime(2026, 3, 1, n)) for i, day in enumerate((1, 10 + n))],
              landing / f"part-{n}.parquet")
    table = run_daily_actuals(spark, str(landing), files_per_batch=1)
    slices = store.live_epoch_paths(spark, table)
    assert [path.split("/")[-2].split("=")[0] for path in slices] == ["epoch", "whole"]
    got = {r.date.day: (r.actual_cups, r.actual_rev, r.n_rows) for r in read_daily_actuals(spark, table).collect()}
    assert got == {1: (10, 50, 5)} | {10 + n: (2, 10, 1) for n in range(5)}


def test_stream_reads_every_file_of_a_table(spark, data_root, tables_dir, tmp_path):
    rows = pq.read_table(f"{data_root}/sf0.001/slot_entries.parquet")
    folder = tmp_path / "in" / "slot_entries.parquet"
    folder.mkdir(parents=True)
    pq.write_table(rows.slice(0, 3000), folder / "part-0.parquet")
    pq.write_table(rows.slice(3000), folder / "part-1.parq")
    streamed = q.stream_daily_actuals(spark, str(tmp_path / "in")).agg(F.sum("actual_cups"), F.sum("actual_rev")).first()
    assert streamed == q.daily_actuals(spark, str(tmp_path / "in")).agg(F.sum("actual_cups"), F.sum("actual_rev")).first()


def test_slice_reads_only_the_months_it_needs(spark, data_root, tables_dir, capsys):
    q.slice_period(spark, f"{data_root}/sf0.001", "2026-05-28").explain()
    plan = capsys.readouterr().out
    assert "202605" in plan.partition("PartitionFilters")[2] and "202606" in plan.partition("PartitionFilters")[2]
