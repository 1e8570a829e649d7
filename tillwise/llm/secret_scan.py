"""Secrets in texts: known key formats, and strings whose characters are too evenly mixed for words.

Everything here is SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.spans import with_spans

_ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
           r"""([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {
    "assign": _ASSIGN,
    "access": "AKIA[A-Z0-9]+",
    # Runs of at least 32 characters are the runs of any length that reach 32.
    "hex": "[0-9a-f]{32,}",
    "entropy": "[A-Za-z0-9+/_=-]{24,}",
}

WINDOW = 24
# Characters of each class, and the bits a character that some window must reach.
CLASSES = {
    "hex": ("0123456789abcdef", 3.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.9),
}
# High-entropy strings that are no secrets: placeholders, UUIDs, runs of the alphabet, and
# strings without both letters and digits.
ALLOWED = (r"(?i)example|sample|dummy|placeholder|x{6}|abcdefgh|01234567"
           r"|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[^0-9]*$|^[^A-Za-z]*$")


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    The window slides by two events: a character enters, and from then on one leaves. Each
    event changes one count, and the sum of count * log2(count) by that count alone. All
    characters must be in ``alphabet``; a value shorter than the window has entropy 0."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""),
                        lambda c: F.position(c, F.lit(alphabet)))

    def event(code: Column, by: int) -> Column:
        return F.struct(code.alias("code"), F.lit(by).alias("by"))

    events = F.flatten(F.transform(codes, lambda code, i: F.when(
        i >= window, F.array(event(code, 1), event(F.get(codes, i - window), -1)),
    ).otherwise(F.array(event(code, 1)))))

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(acc: Column, e: Column) -> Column:
        counts, at = acc["counts"], e["code"]
        before = F.element_at(counts, at)
        total = acc["total"] + weight(before + e["by"]) - weight(before)
        size = acc["size"] + e["by"]
        return F.struct(
            F.concat(F.slice(counts, F.lit(1), at - 1), F.array(before + e["by"]),
                     F.slice(counts, at + 1, F.lit(len(alphabet)))).alias("counts"),
            size.alias("size"), total.alias("total"),
            F.when(size == window, F.greatest(acc["best"], math.log2(window) - total / window))
            .otherwise(acc["best"]).alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
                     F.lit(0).alias("size"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(events, start, step, lambda acc: acc["best"])


def _high_entropy(value: Column) -> Column:
    """Too evenly mixed for its character class, and not on the allow-list."""
    hex_like = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    reached = F.when(hex_like, window_entropy(F.lower(value), CLASSES["hex"][0]) >= CLASSES["hex"][1]) \
        .otherwise(window_entropy(value, CLASSES["base64"][0]) >= CLASSES["base64"][1])
    return ~value.rlike(ALLOWED) & reached


VALID = {
    "assign": lambda v: F.length(F.regexp_extract(v, _ASSIGN, 2)) >= 8,
    "access": lambda v: F.length(v) >= 16,
    "hex": lambda v: F.lit(True),
    "entropy": _high_entropy,
}


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the secrets in each whole text, by place and then by kind.

    A span has first, rank, last (code points, end exclusive) and kind. Values assigned to a
    name such as ``password``, access keys and long hexadecimal strings are always reported;
    ``entropy`` spans are further strings with a window of high Shannon entropy for their
    character class, unless the allow-list knows them or another span covers them. Null and
    empty texts have no spans, repeated rows are judged alike, and other columns pass through
    whatever their names."""
    row = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = with_spans(row, "text", PATTERNS, VALID)

    def named(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["first"].alias("first"), s["last"].alias("last"), F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind")))

    kinds = list(PATTERNS)
    known = F.concat(*[named(rank, kind) for rank, kind in enumerate(kinds[:-1])])
    found = found.withColumn("known", known).withColumn("further", F.filter(
        named(len(kinds) - 1, "entropy"),
        lambda s: ~F.exists("known", lambda k: (k["first"] < s["last"]) & (s["first"] < k["last"]))))
    by_place = F.array_sort(F.transform(F.concat("known", "further"), lambda s: F.struct(
        s["first"].alias("first"), s["rank"].alias("rank"), s["last"].alias("last"),
        s["kind"].alias("kind"))))
    kept = [c for c in df.columns if c != "secrets"]
    return found.select(*[F.col("row")[c].alias(c) for c in kept], by_place.alias("secrets"))
