"""The cover-tree search against comparing every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillwise.llm import nearest


def _expected(rows, k):
    usable = {i: np.floor(64 * np.array(v, np.float64)).astype(int) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = max(map(len, usable.values()))
    usable = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    return {(q, rank, i, s) for q in usable if q % 20 == 0 for rank, (s, i) in enumerate(sorted(
        ((int(usable[q] @ v), i) for i, v in usable.items() if i != q), key=lambda p: (-p[0], p[1]))[:k], 1)}


def test_equals_every_pair(spark, monkeypatch):
    monkeypatch.setattr(nearest, "DATA_BLOCK", 700)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 60)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.2).tolist()) for i in range(1500)]
    rows += [(i, [0.5] * 16) for i in range(1500, 2300)]  # one very common vector
    rows += [(5000, None), (5020, [0.1, None]), (5040, [float("nan")] * 16), (5060, [float("inf")]), (5080, [1.0, 2.0]),
             (None, [1.0] * 16), (5100, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0, 20).collect()
    rounded = [(r.vec_id, r.embedding) for r in table.collect()]
    assert {tuple(r) for r in found} == _expected(rounded, 20)
    assert len(found) == len(set(found))


def test_fewer_rows_than_asked_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.top_k(table, F.col("vec_id") == 0, 20).collect()] == [(0, 1, 1, 8192)]
    assert nearest.top_k(table.where("1 = 0"), F.col("vec_id") == 0, 20).count() == 0
