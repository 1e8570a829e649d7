"""Packing documents into training sequences of fixed length by harmonic classes.

Class k holds pieces of the k-th part of a sequence, so that k of them fill one. Documents are
cut into pieces whose lengths are exactly such parts. Every class then fills its sequences with
a fixed number of pieces, and a piece's place follows from its rank in its class alone.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.tables import stored
from tillwise.llm.word_tokens import kept_encoder

PIECES = ("part int, rank long, doc_id long, start long, length int, doc_tokens long, ids binary")


def class_lengths(capacity: int) -> list[int]:
    """The lengths capacity // k for k = 1, 2, ..., in ascending order. Every length up to the
    root of the capacity is among them."""
    return sorted({capacity // k for k in range(1, capacity + 1)})


def cut(n_tokens: int, capacity: int, lengths: list[int]) -> list[int]:
    """Cut a document into whole sequences and then, again and again, the longest class length
    that fits. What is left shrinks by its square root each time, so that few pieces follow."""
    pieces = [capacity] * (n_tokens // capacity)
    rest = n_tokens % capacity
    while rest:
        pieces.append(lengths[bisect.bisect_right(lengths, rest) - 1])
        rest -= pieces[-1]
    return pieces


def _place_leftovers(counts: dict[int, int], capacity: int, first_sequence: int) -> list[tuple[int, int, int, int]]:
    """Place what is left of each class, too few pieces to fill a sequence: longest first, each
    in the first sequence with room. Returns (length, nth piece left, sequence, offset)."""
    used: list[int] = []
    places = []
    for length in sorted(counts, reverse=True):
        at = 0
        for nth in range(counts[length]):
            while at < len(used) and used[at] + length > capacity:
                at += 1
            if at == len(used):
                used.append(0)
            places.append((length, nth, first_sequence + at, used[at]))
            used[at] += length
    return places


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pack the tokens of ``documents`` (doc_id, text) into sequences of ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, ids (little-endian unsigned 32-bit integers), sequence_id and offset. Each
    document has ``end_id`` behind it; null and empty texts are that id alone; repeated rows are
    packed each by itself.

    Workers cut and rank pieces by themselves. The counts of their classes then give every
    piece its place; they are the only thing gathered, one row per class and partition."""
    lengths = class_lengths(capacity)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = kept_encoder(tokenizer), TaskContext.get().partitionId()
        ranks = dict.fromkeys(lengths, 0)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), words.encode(batch["text"]), strict=True):
                ids += end
                start = 0
                for length in cut(len(ids) // 4, capacity, lengths):
                    rows.append((part, ranks[length], doc_id, start, length, len(ids) // 4,
                                 ids[4 * start:4 * (start + length)]))
                    ranks[length] += 1
                    start += length
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    cut_up = stored(documents.select("doc_id", "text").mapInPandas(pieces, PIECES), "pieces")
    counts = stored(cut_up.groupBy("length", "part").agg(F.count("*").alias("n")), "class-counts")

    # One row per class comes to the driver: a number that the capacity fixes.
    totals = dict(counts.groupBy("length").agg(F.sum("n")).collect())
    first, firsts = 0, []
    for length in sorted(totals):
        full = totals[length] // (capacity // length)
        firsts.append((length, capacity // length, first, full * (capacity // length)))
        first += full
    spark = documents.sparkSession
    classes = spark.createDataFrame(firsts, "length int, per_sequence int, first_sequence long, in_full long")
    leftovers = spark.createDataFrame(
        _place_leftovers({length: totals[length] - in_full for length, _, _, in_full in firsts}, capacity, first),
        "length int, nth long, sequence_id long, offset long")

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
                   .drop("n").join(classes, "length"), "class-places")
    place = F.col("before") + F.col("rank")
    placed = (cut_up.join(ahead, ["length", "part"]).withColumn("place", place)
              .withColumn("nth", F.when(F.col("place") >= F.col("in_full"), F.col("place") - F.col("in_full"))))
    return placed.join(leftovers, ["length", "nth"], "left").select(
        "doc_id", "start", "length", "doc_tokens", "ids",
        F.coalesce("sequence_id", F.col("first_sequence") + F.expr("place div per_sequence")).alias("sequence_id"),
        F.coalesce("offset", F.col("place") % F.col("per_sequence") * F.col("length")).alias("offset"))


ship_with_job(__name__)
