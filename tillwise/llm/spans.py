"""Spans of regular-expression matches, with SQL functions only.

Spark's functions return the matches of a pattern but not where they stand. Splitting the text
by the same pattern gives the texts between the matches, and their lengths give the places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<first:int,last:int,value:string>"


def with_spans(df: DataFrame, text: str, patterns: dict[str, str],
               valid: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Add one column per pattern: its leftmost non-overlapping matches that are valid, in
    text order, as structs of first character, end (exclusive) and matched text.

    Positions count code points. A match that is not valid is dropped without trying a
    shorter or later one in its place. A null text has no matches. The columns take the names
    of the patterns and replace columns of those names."""
    df = df.withColumns({name: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                         for name, pattern in patterns.items()})
    none = F.array().cast(f"array<{SPAN}>")

    def located(name: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))

        def step(acc: Column, pair: Column) -> Column:
            value = F.coalesce(pair["value"], F.lit(""))
            first = acc["at"] + F.char_length(pair["gap"])
            last = first + F.char_length(value)
            found = F.when(
                pair["value"].isNotNull() & valid[name](value),
                F.concat(acc["found"], F.array(F.struct(
                    first.alias("first"), last.alias("last"), value.alias("value")))),
            ).otherwise(acc["found"])
            return F.struct(last.alias("at"), found.alias("found"))

        pairs = F.zip_with(F.split(text, patterns[name], -1), F.col(name),
                           lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.when(F.exists(name, valid[name]),
                      F.aggregate(pairs, start, step, lambda acc: acc["found"])).otherwise(none)

    return df.withColumns({name: located(name) for name in patterns})


def near(text: Column, span: Column, reach: int) -> Column:
    """The text around a span, up to ``reach`` characters on either side."""
    first = F.greatest(span["first"] - reach, F.lit(0))
    return F.substring(text, first + 1, span["last"] + reach - first)


def joined(spans: Column) -> Column:
    """An array of structs with kind, first and last as ``kind:first:last`` texts, joined by
    commas in array order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")
