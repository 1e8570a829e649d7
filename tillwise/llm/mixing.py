"""Mixing sources to target weights, with SQL functions only.

Sizes are summed by source, the sums give each source a target and a repetition rate, and each
document is repeated floor(rate) times, plus once more by a draw seeded by its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import stored

# Words of a text: runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# A source is repeated at most so often.
MAX_REPEATS = 3
# Steps in which a source's draws are counted; its words meet the target to about one step.
DRAW_STEPS = 4096


def word_count(text: Column) -> Column:
    """The number of words in a text as a long; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(totals: DataFrame) -> DataFrame:
    """Weigh sources 1, 2, 3, repeating, in code-point order with null last. One row per
    source passes through the window."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return totals.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def share_targets(totals: DataFrame) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above ``MAX_REPEATS`` times
    its own size; what is above is shared again among the others by weight.

    ``totals`` has source, source_size and weight. The shares that are left settle at one level
    of target per weight: sources whose limit per weight is below that level stand at their
    limit. One row per source passes through the window."""
    limit = F.col("source_size") * float(MAX_REPEATS)
    by_limit = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
                        .over(everything))
            .withColumn("target", F.least(limit, F.col("level") * F.col("weight")))
            .drop("level"))


def _draw(doc_id: Column, text: Column) -> Column:
    """A step from 0 to ``DRAW_STEPS`` - 1, the same in every run; copies of a text draw apart."""
    return F.pmod(F.xxhash64(doc_id, F.xxhash64(text)), F.lit(DRAW_STEPS)).cast("int")


def mixing_rates(documents: DataFrame, weigh=cyclic_weights) -> DataFrame:
    """Per source: source_size, target, full repeats, and the draw below which a document is
    taken once more.

    That draw stands where the fraction left of the rate puts it, corrected for the draws that
    the source's documents really have: the words taken then meet the target to about one
    document or step, instead of on average only."""
    drawn = stored(
        documents.groupBy("source", _draw(F.col("doc_id"), F.col("text")).alias("draw"))
        .agg(F.sum(word_count(F.col("text"))).alias("size")), "mixing-draws")
    totals = weigh(drawn.groupBy("source").agg(F.sum("size").alias("source_size")))
    rates = (share_targets(totals)
             .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                         .otherwise(0).cast("int"))
             .withColumn("more", F.col("target") - F.col("repeats") * F.col("source_size")))
    rates = stored(rates, "mixing-rates")
    upto = Window.partitionBy("source").orderBy("draw")
    reached = (drawn.withColumn("words", F.sum("size").over(upto)).alias("d")
               .join(rates.alias("r"), F.expr("d.source <=> r.source"))
               .select("r.source", (F.col("draw") + 1).alias("draw"),
                       F.abs(F.col("words") - F.col("more")).alias("error"), "more"))
    cuts = reached.groupBy("source").agg(
        F.when(F.min("error") < F.first("more"), F.min_by("draw", F.struct("error", "draw")))
        .otherwise(0).alias("cut"))
    return stored(rates.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source"))
                  .select("r.source", "source_size", "target", "repeats", "cut"), "mixing-cuts")


def _rows_with_mix(documents: DataFrame, weigh) -> DataFrame:
    """Each row of ``documents`` as one struct, ``row``, and its ``mix``."""
    rates = mixing_rates(documents, weigh)
    d, r = documents.select(F.struct("*").alias("row")).alias("d"), rates.alias("r")
    row = F.col("d.row")
    times = F.col("r.repeats") + (_draw(row["doc_id"], row["text"]) < F.col("r.cut")).cast("int")
    mix = F.struct(word_count(row["text"]).alias("size"), F.col("r.source_size").alias("source_size"),
                   F.col("r.target").alias("target"), times.alias("times"))
    return d.join(r, row["source"].eqNullSafe(F.col("r.source"))).select(row.alias("row"), mix.alias("mix"))


def repetitions(documents: DataFrame, weigh=cyclic_weights) -> DataFrame:
    """``documents`` with ``mix``: size, source_size, target and times, how often the mix takes
    the document.

    ``documents`` has doc_id, text and source. A null source is a source of its own; texts
    without words (null, empty) have size 0. Rows that repeat both doc_id and text draw alike.
    Other columns pass through, and a column named ``mix`` is replaced."""
    return _rows_with_mix(documents, weigh).select(
        *[F.col("row")[c].alias(c) for c in documents.columns if c != "mix"], "mix")


def mix(documents: DataFrame, weigh=cyclic_weights) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged."""
    return (_rows_with_mix(documents, weigh)
            .withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.times")))).select("row.*"))
