"""Exact top-k search by inner product, in blocks of queries and data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.cover_tree import NONE, Search
from tillwise.llm.tables import stored

# Rows of the blocks that meet in one task.
QUERY_BLOCK = 2048
DATA_BLOCK = 8192
# Components are rounded down to this fraction of one.
SCALE = 64


def _blocks(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, embedding), the ``k`` rows with the largest
    inner product of components floor(64 * x): query_id, rank from 1, vec_id and score.

    Every row but those of the query's own id is a candidate; ties go to the smaller vec_id.
    Rows without an id, and vectors that are null or hold a null or non-finite component, take
    no part. Shorter vectors count as having zeros behind them. Rows repeated in full count once;
    rows that share an id but not the vector are queries and candidates each by themselves.

    Every block of queries meets every block of data in a task of its own, which searches a
    cover tree of each; the best of all blocks are then merged."""
    usable = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & _finite(F.col("embedding")))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"),
                F.coalesce(is_query, F.lit(False)).alias("asks")).distinct(), "vectors")
    n, asking, dims = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    data_blocks, query_blocks = _blocks(n, DATA_BLOCK), _blocks(asking, QUERY_BLOCK)
    place = F.xxhash64("vec_id", "v")

    def copies(rows: DataFrame, own: str, size: int, other: str, others: int, asks: bool) -> DataFrame:
        return rows.select(F.pmod(place, F.lit(size)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
                           .alias(other), "vec_id", "v", place.alias("key"), F.lit(asks).alias("asks"))

    pairs = copies(usable.where("asks"), "query_block", query_blocks, "data_block", data_blocks, True).unionByName(
        copies(usable, "data_block", data_blocks, "query_block", query_blocks, False))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        ids = rows["vec_id"].to_numpy(np.int64)
        values = np.zeros((len(rows), dims or 0), np.int64)
        for i, v in enumerate(rows["v"]):
            values[i, :len(v)] = v
        asks = rows["asks"].to_numpy(bool)
        found = Search(ids[asks], values[asks], ids[~asks], values[~asks], k)
        query, _ = np.nonzero(found.scores > NONE)
        keys = rows["key"].to_numpy(np.int64)[asks]
        return pd.DataFrame({"query_id": ids[asks][query], "key": keys[query], "vec_id": found.ids[found.scores > NONE],
                             "score": found.scores[found.scores > NONE]})

    best = pairs.groupBy("query_block", "data_block").applyInPandas(
        search, "query_id long, key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


ship_with_job(__name__)
