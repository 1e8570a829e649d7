"""Exact ranks within groups, checked against a plain window row number."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import rank_by_id, rank_by_key_then_id
from tillwise.plans import queries as q


def _rows():
    # Made-up rows: one hot group, ids spread over every 16-bit digit (negatives included),
    # null and repeated slot texts, and single-row groups.
    rng = random.Random(7)
    ids = {0, 1, 2**16, 2**32, 2**48, -1, -2**63, 2**63 - 1}
    while len(ids) < 3000:
        ids.add(rng.randint(-2**63, 2**63 - 1))
    ids = sorted(ids, key=lambda _: rng.random())
    rows = []
    for i, eid in enumerate(ids):
        group = "hot" if i % 10 else f"g{i % 7}"
        slot = rng.choice(["10:00", "11:00", "09:00", None, "x"])
        rows.append((group, slot, eid))
    return rows


def _by_id(df):
    return {r.id: tuple(r) for r in df.select("grp", "slot", "id", "r").collect()}


def test_rank_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "grp string, slot string, id long")
    expected = df.withColumn("r", F.row_number().over(
        Window.partitionBy("grp").orderBy(F.col("slot").asc_nulls_first(), "id")))
    got = rank_by_key_then_id(df, ["grp"], "slot", "id", "r")
    assert _by_id(got) == _by_id(expected)
    by_id = rank_by_id(df, ["grp"], "id", "r")
    expected_id = df.withColumn("r", F.row_number().over(Window.partitionBy("grp").orderBy("id")))
    assert _by_id(by_id) == _by_id(expected_id)


def test_day_slot_profile_ranks_like_a_window(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        got = q.day_slot_profile(spark, folder)
        w = Window.partitionBy("shop_code", "counter", "date").orderBy("time", "entry_id")
        expected = got.drop("slot_rank").withColumn("slot_rank", F.row_number().over(w))
        assert ({r.entry_id: tuple(r) for r in got.collect()}
                == {r.entry_id: tuple(r) for r in expected.select(*got.columns).collect()})
