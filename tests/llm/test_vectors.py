"""Clustering and hard negatives against plain loops over all rows."""

import hashlib
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import clusters, hard_negatives
from tillwise.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, label int, embedding array<float>, cluster string, n int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors around six centres with ties, one very common vector, repeated rows, nulls and
    damaged vectors, and extra columns named like the operators' own."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8))
    rows = [(i, i % 3, (centres[i % 6] + rng.normal(size=8) * 0.1).tolist()) for i in range(900)]
    rows += [(i, i % 2, [0.5] * 8) for i in range(900, 1400)]
    rows += rows[:20] + [(3, 1, [0.25] * 8), (None, 1, [0.5] * 8), (None, 1, [0.5] * 8), (2000, None, [1.0] * 8), (2100, 1, None),
                         (2200, 1, [0.1] * 7 + [None]), (2300, 1, [math.nan] * 8), (2400, 1, [math.inf] * 8),
                         (2500, 1, []), (2600, 1, [1.0, -2.0])]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)


def _usable(table, scale):
    return [(r.vec_id, r.label, np.floor(scale * np.array(r.embedding, np.float64)).astype(int)) for r in table.collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]


def _nearest(vector, centres):
    return min((int(((vector - c) ** 2).sum()), i) for i, c in enumerate(centres))


def test_clusters_equal_plain_k_means(vectors):
    rows = [(i, v) for i, _, v in _usable(vectors, 1024) if len(v) == 8]
    drawn = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), tuple(v)) for i, v in rows if i is not None)
    centres = [np.array(v) for _, v in drawn[:5]]
    for _ in range(4):
        found = [_nearest(v, centres)[1] for _, v in rows]
        for c in set(found):
            members = [v for (_, v), f in zip(rows, found, strict=True) if f == c]
            centres[c] = sum(members) // len(members)
    expected = sorted((-1 if i is None else i, c, d) for i, v in rows for d, c in [_nearest(v, centres)])

    assigned, table = clusters.cluster(vectors, dims=8, scale=1024, k=5, rounds=4, seed=3)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in assigned.collect()) == expected
    for row in table.collect():
        assert row.centroid == centres[row.cluster].tolist()
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.inertia == sum(d for _, _, d in expected)


def test_few_and_no_vectors_to_cluster(spark, vectors):
    two = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    assigned, table = clusters.cluster(two, dims=1, scale=1, k=8, rounds=3, seed=3)
    assert {r.vec_id: r.distance for r in assigned.collect()} == {1: 0, 2: 0} and table.count() == 2
    assigned, table = clusters.cluster(vectors.where("1 = 0"), dims=8, scale=1, k=8, rounds=3, seed=3)
    assert assigned.count() == table.count() == 0


def test_far_centroids_are_not_compared():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (40, 1)) + rng.integers(-20, 20, (40, 16))
    rows = centres[rng.integers(0, 40, 2000)] + rng.integers(-5, 5, (2000, 16))
    found, distance, compared = clusters.nearest_centroids(rows, centres)
    expected = ((rows[:, None] - centres) ** 2).sum(axis=2)
    assert (found == expected.argmin(axis=1)).all() and (distance == expected.min(axis=1)).all()
    assert compared < 0.15 * expected.size


@pytest.mark.parametrize(("dims", "bits"), [(1, 4), (2, 3), (3, 2), (5, 2), (4, 1)])
def test_the_curve_visits_neighbours(dims, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(points, bits)
    walk = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert len(set(keys)) == len(points)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def _expected_negatives(table):
    rows = {(i, label, tuple(np.pad(v, (0, 8 - len(v))))) for i, label, v in _usable(table, 256) if i is not None and label is not None}
    expected = []
    for anchor, own, a in rows:
        if anchor % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            inside = [(n, i) for n, i, label in scored if label != own and 30 * -p <= 100 * -n <= 90 * -p]
            expected += [(anchor, int(positive), rank, int(i), int(-p), int(-n)) for rank, (n, i) in enumerate(inside[:10], 1)]
    return sorted(expected)


def test_hard_negatives_equal_every_pair(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "PAGE", 4)
    monkeypatch.setattr(hard_negatives, "ZONES", 7)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, 256, 5, 10, 30, 90)
    assert sorted(tuple(r) for r in found.collect()) == _expected_negatives(vectors)
    assert hard_negatives.hard_negatives(vectors.where("1 = 0"), F.lit(True), 256, 5, 10, 30, 90).count() == 0


def test_anchors_skip_blocks_out_of_reach(spark):
    rng = np.random.default_rng(4)
    centres = np.eye(16)[:12]
    rows = [(i, i % 12 // 2, np.floor(100 * (centres[i % 12] + rng.normal(size=16) * 0.02)).astype(int).tolist()) for i in range(6000)]
    table = spark.createDataFrame(rows, "vec_id long, label long, v array<long>").withColumn("curve", hard_negatives._on_curve(-20, 120)("v"))
    blocks = hard_negatives._packed(table, 100, "blocks")
    pages = hard_negatives._packed(table.where("vec_id % 100 = 0"), 10, "pages")
    read = hard_negatives.blocks_for_positives(pages, blocks, 5).agg(F.sum(F.size("asking"))).first()[0]
    # A sixth of the blocks have an anchor's label; half of these lie around its own centre.
    assert read < 0.12 * 60 * 60
