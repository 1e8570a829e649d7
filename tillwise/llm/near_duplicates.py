"""Near-duplicate texts by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import components
from tillwise.llm.fingerprints import fingerprint
from tillwise.llm.tables import stored

# Bits in each segment of a fingerprint. Wider segments need 562 look-ups for four bits instead of 45,
# but bring up a hundred and sixty times fewer fingerprints by chance. That pays from MANY on.
SEGMENTS = (21, 21, 22)
WIDE_SEGMENTS = (32, 32)
MANY = 25_000_000


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def probes(max_distance: int, segments: tuple[int, ...] = SEGMENTS) -> list[tuple[int, int, int]]:
    """(segment mask, flipped bits, lowest flipped bit) of the keys that a fingerprint looks up.

    Each segment gets a radius such that fingerprints within ``max_distance`` bits lie within
    the radius in at least one segment: were each further apart by one bit more than its
    radius, the distance would exceed ``max_distance``. A segment's ball is every set of at
    most that many of its bits."""
    spare = max_distance - len(segments) + 1
    if spare < 0:
        segments, spare = (64,), max_distance
    radii = [spare // len(segments) + (i < spare % len(segments)) for i in range(len(segments))]
    found = []
    for width, end, radius in zip(segments, accumulate(segments), radii, strict=True):
        bits = [1 << b for b in range(end - width, end)]
        found += [(_signed(sum(bits)), _signed(sum(ball)), _signed(ball[0]) if ball else 0)
                  for size in range(radius + 1) for ball in combinations(bits, size)]
    return found


def close_fingerprints(prints: DataFrame, max_distance: int, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """Pairs (high, low) of the distinct fingerprints in ``prints.fingerprint`` that differ in
    1 to ``max_distance`` bits.

    Every fingerprint stands in a table once per segment. It looks up the keys in a small
    Hamming ball around its own segments, and the full distance is verified in the join. Of two
    fingerprints only one looks up the other: the one whose lowest differing bit in that
    segment is 0, or the smaller one if the segments are equal."""
    balls = probes(max_distance, segments)

    def each(rows, names):
        return F.explode(F.array(*[F.struct(*[F.lit(v).cast("long").alias(n)
                                              for n, v in zip(names, row, strict=True)]) for row in rows]))

    table = prints.select(F.col("fingerprint").alias("low"), each(
        [(mask,) for mask in dict.fromkeys(b[0] for b in balls)], ["mask"]).alias("p")).select(
        "low", F.col("p.mask").alias("mask"), F.col("low").bitwiseAND(F.col("p.mask")).alias("key"))
    asked = (prints.select(F.col("fingerprint").alias("high"), each(balls, ["mask", "flips", "first"]).alias("p"))
             .where(F.col("high").bitwiseAND(F.col("p.first")) == 0)
             .select("high", F.col("p.mask").alias("mask"), F.col("p.flips").alias("flips"),
                     F.col("high").bitwiseXOR(F.col("p.flips")).bitwiseAND(F.col("p.mask")).alias("key")))
    close = F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance
    return (asked.join(table, (asked["mask"] == table["mask"]) & (asked["key"] == table["key"]) & close
                       & ((F.col("flips") != 0) | (F.col("high") > F.col("low"))))
            .select("high", "low"))


def near_duplicates(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Per document of (doc_id, text): its SimHash ``fingerprint`` (a long) and ``component_id``,
    the smallest doc_id among the documents that links of at most ``max_distance`` bits reach.

    Documents with equal fingerprints enter the search once. Texts without words (null, empty)
    share fingerprint 0, which links like any other. Repeated rows come back repeated; null ids
    never name a component that has another id."""
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    segments = SEGMENTS if distinct.count() < MANY else WIDE_SEGMENTS
    reached = components(close_fingerprints(distinct, max_distance, segments))
    linked = stored(distinct.join(reached, distinct["fingerprint"] == reached["node"])
                    .select("fingerprint", "first_id", "component"), "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(linked.join(least, "component").select("fingerprint", "component_id"), "fingerprint-classes")
    whole = (distinct.join(classes, "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(whole, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``documents`` with one document of each group of near duplicates: the one with the
    smallest doc_id, and of texts that share it, or have none, the one with the smallest hash.
    A document without a doc_id stays only if its group has none with one. Rows that repeat
    both doc_id and text are reduced to one."""
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"))
    found = stored(near_duplicates(documents.select(place.alias("doc_id"), "text"), shingle_words, max_distance)
                   .select("doc_id.*", (F.col("doc_id") == F.col("component_id")).alias("is_first")), "near-duplicates")
    own = ["doc_id", "hash"]
    dropped = stored(found.where("NOT is_first").select(*own).distinct(), "dropped").alias("x")
    repeated = stored(found.where("is_first").groupBy(*own).count().where("count > 1").select(*own),
                      "repeated").alias("x")
    same = F.expr("d.doc_id <=> x.doc_id AND xxhash64(d.text) = x.hash")
    kept = documents.alias("d").join(dropped, same, "left_anti").alias("d")
    return (kept.join(repeated, same, "left_anti")
            .union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])))
