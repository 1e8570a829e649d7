"""Removal of passages that stand earlier in the corpus, byte for byte.

Texts that can't share a passage never meet. Every window of ``LENGTH`` bytes contains the gram
with the smallest hash in it, its anchor, and equal windows have equal anchors. So it is enough
to compare the surroundings of equal anchors, and only of those that the corpus has twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.suffixes import repeated_windows
from tillwise.llm.tables import stored

LENGTH = 100
# Longer grams repeat less often by chance, but leave more anchors.
GRAM = 40
# Bytes of surroundings whose suffixes a task merges at a time; it never cuts an anchor's group.
MERGE_BYTES = 1 << 19
# Different surroundings that are merged in one group; larger groups are split until they fit.
MOST_TOGETHER = 1 << 12
# Windows start at so many places beside an anchor: in a whole group, and in the parts it splits into.
SPANS = (LENGTH - GRAM + 1, 16, 4, 1)
# Odd multiplier of the rolling hash, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:])


def anchors(data: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window of ``data``."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0][:len(data)])))
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers[1][:len(data) - GRAM + 1]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    width = LENGTH - GRAM + 1
    least = np.pad(_slide(grams, width, np.minimum), width - 1)
    at = np.flatnonzero(grams == _slide(least, width, np.maximum))
    return at, grams[at].view(np.int64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, f, np.uint64))))
                 for f in (FACTOR, INVERSE))


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = _powers(1 << 16)
    for batch in batches:
        for _, part in batch.groupby(np.arange(len(batch)) // 500):
            found = []
            for data in part["data"]:
                if len(data) > len(powers[0]):
                    powers = _powers(len(data))
                found.append(anchors(np.frombuffer(data, np.uint8), powers))
            counts = [len(at) for at, _ in found]
            yield pd.DataFrame({"doc": part["doc"].repeat(counts), "at": np.concatenate([at for at, _ in found]),
                                "gram": np.concatenate([gram for _, gram in found])})


def _twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by gram, those whose gram stands in a row beside them. The first and the last
    row stay as well, since their grams may go on in the partitions before and behind."""
    held, held_stays = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        grams = rows["gram"].to_numpy()
        same = grams[1:] == grams[:-1]
        stays = np.concatenate(([held_stays], same)) | np.concatenate((same, [False]))
        yield rows.loc[stays[:-1].nonzero()[0], ["doc", "at"]]
        held, held_stays = rows.iloc[-1:].reset_index(drop=True), bool(stays[-1])
    if held is not None:
        yield held[["doc", "at"]]


def _reach(at: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each anchor, how far back windows may start: behind the nearest smaller anchor before
    it, or as far as they still contain the anchor."""
    first = at - (LENGTH - GRAM)
    open_, step = np.arange(len(at)), 1
    while True:
        open_ = open_[open_ >= step]
        open_ = open_[at[open_ - step] >= first[open_]]
        if not len(open_):
            return first
        smaller = grams[open_ - step] < grams[open_]
        first[open_[smaller]] = at[open_[smaller] - step] + 1
        open_, step = open_[~smaller], step + 1


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each anchor that the corpus has twice, the text of the windows whose anchor it is."""
    powers = _powers(1 << 16)
    for batch in batches:
        for _, part in batch.groupby(np.arange(len(batch)) // 500):
            found, around = [], []
            for data, repeated in zip(part["data"], part["anchors"], strict=True):
                size = len(data)
                if size > len(powers[0]):
                    powers = _powers(size)
                at, signed = anchors(np.frombuffer(data, np.uint8), powers)
                grams = signed.view(np.uint64)
                starts = np.maximum(_reach(at, grams), 0)
                # The same from behind: positions count from the end of the text.
                ends = np.minimum(size - _reach((size - GRAM - at)[::-1], grams[::-1])[::-1], size)
                twice = np.isin(at, np.asarray(repeated, np.int64))
                found.append((signed[twice], starts[twice], at[twice]))
                around += [data[a:b] for a, b in zip(starts[twice].tolist(), ends[twice].tolist(), strict=True)]
            grams, starts, at = map(np.concatenate, zip(*found, strict=True))
            counts = [len(f[0]) for f in found]
            yield pd.DataFrame({"group": grams, "doc": part["doc"].to_numpy().repeat(counts),
                                "key": part["key"].to_numpy().repeat(counts), "start": starts,
                                "anchor": at - starts, "around": around})


def _may_repeat(group: pd.DataFrame) -> pd.Series:
    """Whether surroundings can share a window with others. A shared window reaches at least
    half of what it has beside the anchor to the same side of it in both."""
    half = (LENGTH - GRAM) // 2
    texts = list(zip(group["around"], group["anchor"].tolist(), strict=True))
    left = pd.Series([s[a - half:a + GRAM] if a >= half else None for s, a in texts], group.index, object)
    right = pd.Series([s[a:a + GRAM + half] if len(s) >= a + GRAM + half else None for s, a in texts],
                      group.index, object)
    return (left.notna() & left.duplicated(keep=False)) | (right.notna() & right.duplicated(keep=False))


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """Spans of the repeated windows in some groups of surroundings."""
    group = group[_may_repeat(group)].reset_index(drop=True)
    if group.empty:
        return pd.DataFrame({"doc": [], "key": [], "first": [], "last": []})
    # Texts are numbered in corpus order; places in them are numbers below 2**32.
    docs = group[["doc", "key"]].drop_duplicates().sort_values(["doc", "key"])
    docs["number"] = np.arange(len(docs))
    number = group[["doc", "key"]].merge(docs, how="left")["number"].to_numpy(np.int64)
    places = (number << 32) + group["start"].to_numpy(np.int64)
    string, offset = repeated_windows(group["around"].tolist(), places, LENGTH)
    starts = np.unique(places[string] + offset)
    if not len(starts):
        return pd.DataFrame({"doc": [], "key": [], "first": [], "last": []})
    new = np.flatnonzero(np.concatenate(([True], np.diff(starts) > 1)))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    owner = docs.iloc[first >> 32]
    return pd.DataFrame({"doc": owner["doc"].to_numpy(), "key": owner["key"].to_numpy(),
                         "first": first & 0xFFFFFFFF, "last": (last & 0xFFFFFFFF) + LENGTH})


def _merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by group; merge many groups at a time, each with all its rows."""
    waiting = pd.DataFrame()
    for batch in batches:
        waiting = pd.concat([waiting, batch], ignore_index=True)
        whole = waiting["group"] != waiting["group"].iloc[-1]
        if waiting.loc[whole, "around"].map(len).sum() > MERGE_BYTES:
            yield _merge(waiting[whole])
            waiting = waiting[~whole]
    if len(waiting):
        yield _merge(waiting)


def _split(groups: DataFrame, span: int, part: int) -> DataFrame:
    """Cut surroundings into pieces for the windows that start at ``part`` places in a row, out of
    ``span``. Such windows share the bytes in the middle, so that only pieces with the same middle
    stay in one group."""
    back = F.col("back")
    skipped = F.greatest(F.col("anchor") - back - part + 1, F.lit(0))
    end = F.least(F.col("anchor") - back + LENGTH, F.length("around"))
    middle = F.substring("around", F.col("anchor") - back + 1, F.lit(LENGTH - part + 1))
    return (groups.withColumn("back", F.explode(F.sequence(back, back + span - 1, F.lit(part))))
            .where((back <= F.col("anchor")) & (F.col("anchor") - back - part + 1 + LENGTH <= F.length("around")))
            .select(F.xxhash64("group", "back", middle).alias("group"), "doc", "key",
                    (F.col("start") + skipped).alias("start"), (F.col("anchor") - skipped).alias("anchor"), "back",
                    F.substring("around", skipped + 1, end - skipped).alias("around")))


def _repeated_spans(around: DataFrame) -> DataFrame:
    """Spans (doc, key, first, last) of the windows in surroundings that also start earlier.

    Of equal surroundings the first go on; all others are repeated from end to end. Groups that are
    small enough are merged. Those of a passage which very many texts share are split by what their
    windows have in common, and go through the same steps again. A group for windows of a single
    place has only equal pieces, so nothing is left of it to merge."""
    place = ["doc", "key", "start", "last", "anchor"]
    groups, found = around.withColumn("back", F.lit(0)), []
    for span, part in zip(SPANS, [*SPANS[1:], None], strict=True):
        groups = stored(groups.withColumn("last", F.col("start") + F.length("around")), "surroundings")
        firsts = stored(groups.groupBy("group", "anchor", F.xxhash64("around"), F.xxhash64(F.lit(1), "around")).agg(
            F.min(F.struct("doc", "key", "start", "last", "back", "around")).alias("first"))
            .select("group", "anchor", "first.*"), "first-surroundings")
        # Places are unique, so that surroundings which very many texts share stay spread out here.
        found.append(groups.join(firsts, place, "left_anti").select("doc", "key", F.col("start").alias("first"), "last"))
        if part is None:
            break
        large = stored(firsts.groupBy("group").count().where(F.col("count") > MOST_TOGETHER).select("group"), "large-groups")
        found.append(firsts.join(large, "group", "left_anti").select("group", "doc", "key", "start", "anchor", "around")
                     .repartition("group").sortWithinPartitions("group")
                     .mapInPandas(_merge_partition, "doc long, key long, first long, last long"))
        if large.isEmpty():
            break
        groups = _split(firsts.join(large, "group", "left_semi"), span, part)
    return reduce(DataFrame.unionByName, found)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            edges = np.zeros(len(row.data) + 1, np.int64)
            if row.whole:
                edges[0] += 1
            elif row.spans is not None:
                np.add.at(edges, [s["first"] for s in row.spans], 1)
                np.add.at(edges, [s["last"] for s in row.spans], -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(row.data, np.uint8)[~gone].tobytes()
            n_spans = np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1)
            rows.append((len(gone), int(gone.sum()), int(n_spans), kept, hashlib.sha256(kept).hexdigest()))
        yield pd.concat([batch[["doc_id"]].astype("Int64").reset_index(drop=True), pd.DataFrame(
            rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])], axis=1)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte of ``documents`` (doc_id, text) that a string of ``LENGTH`` bytes covers
    which also starts earlier: in a document with a smaller doc_id, or further ahead in the same.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes left,
    in a row) and kept_sha256. Null and empty texts have no bytes. Null ids come last; texts
    that share an id are ordered by their hash; rows repeated in full are one document, and each
    of them gets its result."""
    rows = documents.select(
        "doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("key"),
        F.coalesce(F.encode("text", "utf-8"), F.lit(b"")).alias("data"), F.md5(F.encode("text", "utf-8")).alias("md5"))
    # Only the first document of each group of copies is searched; the others go as a whole.
    firsts = stored(rows.where(F.length("data") >= LENGTH).groupBy("md5").agg(
        F.min(F.struct("doc", "key")).alias("first"), F.countDistinct("doc").alias("n")), "first-copies")
    copies = stored(rows.join(firsts.where("n > 1"), "md5").where(F.struct("doc", "key") != F.col("first"))
                    .select("doc", "key").distinct(), "later-copies")
    own = ["doc", "key"]
    texts = rows.where(F.length("data") >= LENGTH).select(*own, "data").join(copies, own, "left_anti")
    found = stored(texts.mapInPandas(_find_anchors, "doc long, at int, gram long"), "anchors")
    # Ranges of (gram, doc) are even however often a gram stands in the corpus. Texts that share an
    # id share their places, and a few of these are not repeated: both only add to what is compared.
    repeated = (found.repartitionByRange("gram", "doc").sortWithinPartitions("gram").mapInPandas(_twice, "doc long, at int")
                .groupBy("doc").agg(F.collect_set("at").alias("anchors")))
    around = texts.join(repeated, "doc").mapInPandas(
        _surroundings, "group long, doc long, key long, start long, anchor long, around binary")
    spans = stored(_repeated_spans(around).groupBy(*own).agg(
        F.collect_set(F.struct("first", "last")).alias("spans")), "repeated-spans")
    return (rows.join(spans, own, "left").join(copies.withColumn("copy", F.lit(True)), own, "left")
            .select("doc_id", "data", "spans", F.coalesce("copy", F.lit(False)).alias("whole"))
            .mapInPandas(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, "
                                  "kept_sha256 string"))


ship_with_job(__name__)
