"""Hard negatives: for an anchor and each of its positives, the best-scoring rows of other labels
within a window below the positive's score.

Rows are sorted by label and by their place on a Hilbert curve and cut into blocks of equal size,
each a row of a Parquet table with the least and greatest value of every component. From these
zone maps, interval arithmetic bounds the scores that an anchor can reach in a block. An anchor
reads the blocks whose bounds meet its windows, and no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.hilbert import hilbert_keys
from tillwise.llm.tables import stored
from tillwise.llm.vectors import is_finite, scaled

# Rows of a block, anchors of a page, and zone maps that a page meets at a time.
BLOCK = 2048
PAGE = 512
ZONES = 4096
# Bits of each component that place a vector on the curve.
CURVE_BITS = 4
NOTHING = np.iinfo(np.int64).min

PACKED = ("number long, n int, label_low long, label_high long, low array<long>, high array<long>, "
          "ids array<long>, labels array<long>, vectors binary")


def reach(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each anchor can have with a vector whose
    components lie between each row of ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _on_curve(low: int, high: int):
    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        points = (np.stack(vectors.to_list()) - low << CURVE_BITS) // (high - low + 1)
        return pd.Series(hilbert_keys(points, CURVE_BITS))
    return place


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` (vec_id, label, curve, v) in order of label and curve, ``size`` to a row."""
    order = ["label", "curve", "vec_id"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("curve")
                    .withColumn("at", F.monotonically_increasing_id()), f"{name}-sorted")
    # The number that Spark gives holds the partition above its lower 33 bits.
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(placed.groupBy(part.alias("part")).count()
                   .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), f"{name}-parts")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        vectors = np.stack(group["v"].to_list())
        return pd.DataFrame({
            "number": group["number"].iloc[:1].to_list(), "n": len(group),
            "label_low": group["label"].min(), "label_high": group["label"].max(),
            "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)],
            "ids": [group["vec_id"].to_numpy()], "labels": [group["label"].to_numpy()],
            "vectors": [vectors.astype("<i4").tobytes()]})

    numbered = placed.withColumn("part", part).join(parts, "part").select(
        F.floor(place / size).alias("number"), "vec_id", "label", "v")
    return stored(numbered.groupBy("number").applyInPandas(pack, PACKED), name)


def _vectors(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, "<i4").reshape(n, -1).astype(np.float64)


def _zone_lists(blocks: DataFrame) -> tuple[DataFrame, int]:
    """The zone maps of all blocks, many to a row, and the number of rows."""
    zone = F.struct(F.col("number").alias("block"), "n", "label_low", "label_high", "low", "high")
    lists = (blocks.groupBy(F.expr(f"number div {ZONES}").alias("chunk"))
             .agg(F.sort_array(F.collect_list(zone)).alias("zones")))
    return lists, (blocks.agg(F.max("number")).first()[0] or 0) // ZONES + 1


def _choices(pages: DataFrame, blocks: DataFrame, choose) -> DataFrame:
    """The blocks that each page's anchors must read: (page, block, asking), ``asking`` being
    the anchors' places in the page. ``choose(page, vectors, zones, least, greatest)`` says it
    for each anchor and zone."""
    zones, chunks = _zone_lists(blocks)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch.itertuples():
                near = pd.DataFrame([tuple(z.values()) if isinstance(z, dict) else tuple(z) for z in page.zones],
                                    columns=["block", "n", "label_low", "label_high", "low", "high"])
                vectors = _vectors(page.vectors, page.n)
                bounds = reach(vectors, np.stack(near["low"]).astype(float), np.stack(near["high"]).astype(float))
                wanted = choose(page, near, *bounds)
                read = np.flatnonzero(wanted.any(axis=0))
                if len(read):
                    yield pd.DataFrame({"page": page.number, "block": near["block"].to_numpy()[read],
                                        "asking": [np.flatnonzero(wanted[:, b]) for b in read]})

    return (pages.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
            .join(zones, "chunk").mapInPandas(compare, "page long, block long, asking array<int>"))


def blocks_for_positives(pages: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The blocks that may hold one of an anchor's ``k`` best rows of its own label. A block of
    that label alone with more than ``k`` rows promises so many scores of its least bound."""
    def choose(page, zones, least, greatest):
        own = np.asarray(page.labels)[:, None]
        low, high = zones["label_low"].to_numpy(), zones["label_high"].to_numpy()
        promised = (low == own) & (high == own) & (zones["n"].to_numpy() > k)
        floor = np.where(promised, least, -np.inf).max(axis=1, keepdims=True)
        return (low <= own) & (own <= high) & (greatest >= floor)

    return _choices(pages, blocks, choose)


def blocks_for_negatives(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """The blocks with other labels whose bounds meet one of an anchor's windows. ``pages`` has
    the windows in the column ``windows``."""
    def choose(page, zones, least, greatest):
        own = np.asarray(page.labels)[:, None]
        other = (zones["label_low"].to_numpy() != own) | (zones["label_high"].to_numpy() != own)
        met = np.zeros(least.shape, bool)
        for w in page.windows:
            met[w["anchor"]] |= (greatest[w["anchor"]] >= w["least"]) & (least[w["anchor"]] <= w["greatest"])
        return other & met

    return _choices(pages, blocks, choose)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` greatest allowed scores of each row, ties to the smaller column: rows, columns,
    scores."""
    width = scores.shape[1]
    keys = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), NOTHING)
    top = np.partition(keys, width - k, axis=1)[:, width - k:] if width > k else keys
    row, at = np.nonzero(top > NOTHING)
    found = top[row, at]
    return row, width - 1 - found % width, found // width


def _read(choices: DataFrame, pages: DataFrame, blocks: DataFrame, search, schema: str) -> DataFrame:
    """Let ``search(page, block, asking, scores, own, other)`` see the scores of the anchors that
    ask with all rows of each chosen block, and which rows have the anchor's label or another."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                asking = np.asarray(pair.asking)
                scores = (_vectors(pair.vectors, pair.n)[asking] @ _vectors(pair.block_vectors, pair.block_n).T).astype(np.int64)
                same = np.asarray(pair.labels)[asking][:, None] == np.asarray(pair.block_labels)
                itself = np.asarray(pair.ids)[asking][:, None] == np.asarray(pair.block_ids)
                yield search(pair, asking, scores, same & ~itself, ~same & ~itself)

    block = blocks.select(F.col("number").alias("block"), *[F.col(c).alias(f"block_{c}") for c in ("n", "ids", "labels", "vectors")])
    page = pages.withColumnRenamed("number", "page").drop("low", "high")
    return choices.join(page, "page").join(block, "block").mapInPandas(score, schema)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int, positives: int, negatives: int,
                   least: int, greatest: int) -> DataFrame:
    """For every anchor of ``vectors`` (vec_id, label, embedding) and each of its ``positives``
    best rows of the same label, the ``negatives`` best rows of other labels that score between
    ``least`` and ``greatest`` percent of the positive: anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score.

    Scores are inner products of the components floor(scale * x); higher ones come first, ties go
    to the smaller vec_id. An anchor never meets a row with its own id. A positive without such
    negatives gives no rows, as always where its score is below zero. Labels are whole numbers.

    Rows without an id or a label, and vectors that are null or hold a null or non-finite
    component, take no part. Shorter vectors count as having zeros behind them. Rows repeated in
    full count once; rows that share an id but not the vector or label count each by itself."""
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    dims = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    # Scores times the rows of a block stay below 2 ** 63, and scores are exact as doubles.
    whole = scaled(F.col("embedding"), scale, int((2.0 ** 50 / dims) ** 0.5))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding")))
    rows = stored(usable.select("vec_id", F.col("label").cast("long").alias("label"), padded.alias("v"),
                                F.coalesce(is_anchor, F.lit(False)).alias("asks")).distinct(), "labelled")
    low, high = rows.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    rows = rows.withColumn("curve", _on_curve(low or 0, high or 0)("v"))
    blocks = _packed(rows.drop("asks"), BLOCK, "blocks")
    pages = _packed(rows.where("asks").drop("asks"), PAGE, "pages")

    def find_positives(pair, asking, scores, same, other):
        row, column, score = _best(scores, same, positives)
        return pd.DataFrame({"page": pair.page, "anchor": asking[row], "vec_id": np.asarray(pair.block_ids)[column], "score": score})

    found = _read(blocks_for_positives(pages, blocks, positives), pages, blocks, find_positives,
                  "page long, anchor int, vec_id long, score long")
    window = F.struct("anchor", F.col("vec_id").alias("positive"), "score", F.expr(f"(score * {least} + 99) div 100").alias("least"),
                      F.expr(f"score * {greatest} div 100").alias("greatest"))
    # A score below zero has an empty window.
    windows = (_ranked(found, ["page", "anchor"], positives).where("score >= 0")
               .select("page", window.alias("window")).groupBy("page").agg(F.collect_list("window").alias("windows")))
    asking_pages = stored(pages.join(windows.withColumnRenamed("page", "number"), "number"), "windows")

    def find_negatives(pair, asking, scores, same, other):
        place = {anchor: i for i, anchor in enumerate(asking.tolist())}
        asked = [w for w in pair.windows if w["anchor"] in place]
        own = np.array([place[w["anchor"]] for w in asked], np.int64)
        bounds = np.array([(w["least"], w["greatest"]) for w in asked], np.int64).reshape(-1, 2, 1)
        inside = other[own] & (scores[own] >= bounds[:, 0]) & (scores[own] <= bounds[:, 1])
        row, column, score = _best(scores[own], inside, negatives)
        ids = np.asarray(pair.ids)
        return pd.DataFrame({
            "page": pair.page, "anchor": asking[own[row]], "anchor_id": ids[asking[own[row]]],
            "positive_id": np.array([w["positive"] for w in asked], np.int64)[row],
            "positive_score": np.array([w["score"] for w in asked], np.int64)[row],
            "vec_id": np.asarray(pair.block_ids)[column], "score": score})

    found = _read(blocks_for_negatives(asking_pages, blocks), asking_pages, blocks, find_negatives,
                  "page long, anchor int, anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    keys = ["page", "anchor", "positive_id", "positive_score"]
    return _ranked(found, keys, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


ship_with_job(__name__)
ship_with_job("tillwise.llm.hilbert")
