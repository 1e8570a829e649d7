"""Connected components of a graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Point the neighbours of each node, as listed in (node, other), at the least of them and
    the node itself. The least is a partial aggregate and comes back by a join, so that the
    links of a hub never meet in one task."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def components(links: DataFrame) -> DataFrame:
    """(high, low) links between 64-bit node numbers to (node, component), where component is
    the least node reachable. Only nodes with a link to another one are returned.

    Each round points every node's larger neighbours, then its smaller ones, at the least node
    it sees. The number of rounds grows with the logarithm of the graph's size; each writes
    its links to the shared folder and goes on from there."""
    def link(high, low):
        return F.greatest(high, low).alias("high"), F.least(high, low).alias("low")

    links = stored(links.where("high != low").select(*link("high", "low")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        seen = state
        both = links.selectExpr("high AS node", "low AS other").union(
            links.selectExpr("low AS node", "high AS other"))
        larger = (_towards_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _towards_least(larger)
        links = stored(smaller.select(*link("other", "least")).union(smaller.select(*link("node", "least")))
                       .where("high != low").distinct(), "links")
