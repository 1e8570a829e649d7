"""k-means over whole-number vectors by equal-average equal-variance search.

The squared distance of two vectors is at least the squared difference of their component sums
plus that of their spreads, divided by the number of components. Centroids are therefore sorted
by component sum and tried outward from a vector's own sum: once the sums alone differ too much,
all further centroids are out; if sums and spreads together do, this centroid is. What is left
is compared exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.tables import stored
from tillwise.llm.vectors import is_finite, matrix, scaled

FARTHEST = np.iinfo(np.int64).max
# Spreads are square roots; a bound this much below the limit is left to the exact comparison.
ROUNDING = 1e-9


def _sums_and_spreads(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component sums, and the square root of dims * (sum of squares) - sum ** 2."""
    sums = vectors.sum(axis=1)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return sums, np.sqrt((vectors.shape[1] * squares - sums * sums).astype(np.float64))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the smaller number), its squared distance, and
    how many distances had to be computed."""
    n, dims = vectors.shape
    sums, spreads = _sums_and_spreads(vectors)
    centre_sums, centre_spreads = _sums_and_spreads(centroids)
    order = np.argsort(centre_sums, kind="stable")
    sorted_sums = centre_sums[order]
    above = np.searchsorted(sorted_sums, sums)
    below = above - 1
    found = np.full(n, len(centroids), np.int64)
    # The least squared distance so far, times the number of components.
    best = np.full(n, FARTHEST, np.int64)
    searching, compared = np.arange(n), 0
    while len(searching):
        low, high, own = below[searching], above[searching], sums[searching]
        gap_low = np.where(low >= 0, own - sorted_sums[np.maximum(low, 0)], FARTHEST)
        gap_high = np.where(high < len(order), sorted_sums[np.minimum(high, len(order) - 1)] - own, FARTHEST)
        gap, downward = np.minimum(gap_low, gap_high), gap_low <= gap_high
        near = gap < FARTHEST
        near[near] = gap[near] ** 2 <= best[searching[near]]
        searching, gap, downward = searching[near], gap[near], downward[near]
        centre = order[np.where(downward, low[near], high[near])]
        below[searching[downward]] -= 1
        above[searching[~downward]] += 1
        bound = gap.astype(np.float64) ** 2 + (spreads[searching] - centre_spreads[centre]) ** 2
        close = bound * (1 - ROUNDING) <= best[searching]
        rows, centre = searching[close], centre[close]
        compared += len(rows)
        apart = vectors[rows] - centroids[centre]
        distance = np.einsum("ij,ij->i", apart, apart) * dims
        nearer = (distance < best[rows]) | (distance == best[rows]) & (centre < found[rows])
        best[rows[nearer]], found[rows[nearer]] = distance[nearer], centre[nearer]
    return found, best // dims, compared


def _seeds(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest hashes, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.v for row in vectors.orderBy(drawn.asc_nulls_last(), "v").limit(k).collect()]


def cluster(vectors: DataFrame, dims: int, scale: int, k: int, rounds: int,
            seed: int) -> tuple[DataFrame, DataFrame]:
    """Group the rows of ``vectors`` (vec_id, embedding) around ``k`` centroids.

    Components become floor(scale * x). Every round assigns all vectors to their nearest
    centroid and moves each centroid to the floor of their mean; one without vectors stays. All
    vectors are then assigned once more. Returns (vec_id, cluster, distance), with the squared
    distance, and for each cluster that has vectors (cluster, centroid, cluster_inertia, inertia):
    its final centroid and the distances summed over its vectors and over all.

    Vectors that are null, have another number of components than ``dims``, or hold a null or
    non-finite one take no part. Repeated rows count each by itself, rows without an id too, but
    those become first centroids only where no others are left. With fewer than ``k`` rows there
    are as many centroids as rows; an empty table gives no rows and no centroids.

    In each round every partition sends ``k`` sums; the driver holds ``k`` centroids."""
    usable = stored(vectors.where(is_finite(F.col("embedding")) & (F.size("embedding") == dims)).select(
        "vec_id", scaled(F.col("embedding"), scale, (1 << 30) // dims).alias("v")), "vectors")
    centroids = _seeds(usable, k, seed)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids, np.int64)
        counts, sums = np.zeros(len(centres), np.int64), np.zeros_like(centres)
        for batch in batches:
            rows = matrix(batch.column("v"), dims)
            found, _, _ = nearest_centroids(rows, centres)
            order = np.argsort(found, kind="stable")
            present, first = np.unique(found[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(rows[order], first)
                counts += np.bincount(found, minlength=len(centres))
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(range(len(centres)), pa.int32()), "n": counts,
            "total": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids, np.int64)
        for batch in batches:
            found, distance, _ = nearest_centroids(matrix(batch.column("v"), dims), centres)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "cluster": found.astype(np.int32), "distance": distance})

    for _ in range(rounds if centroids else 0):
        parts = usable.select("v").mapInArrow(totals, "cluster int, n long, total array<long>").where("n > 0")
        moved = (parts.select("cluster", "n", F.posexplode("total").alias("at", "total"))
                 .groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        before = centroids
        centroids = [list(c) for c in before]
        for row in moved:
            centroids[row.cluster][row.at] = row.total // row.n
        if centroids == before:
            break
    ids = usable.schema["vec_id"].dataType.simpleString()
    assigned = stored(usable.mapInArrow(assign, f"vec_id {ids}, cluster int, distance long"), "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    return assigned, stored(vectors.sparkSession.createDataFrame(
        [(i, centroids[i], inertia[i], sum(inertia.values())) for i in sorted(inertia)],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long"), "centroids")


ship_with_job(__name__)
ship_with_job("tillwise.llm.vectors")
