"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round moves a node's larger neighbours to its smallest one, then all
    its smaller neighbours to the smallest of these, until every component is
    a star.  The longest path shrinks by a constant factor, so a chain of n
    nodes takes about log n rounds.  A round's links are written with
    ``checkpoint()``: a lost executor costs one round at most, and earlier
    rounds leave no files behind.  Links of a node
    to itself only name the node.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars = settle(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while (state := _digest(stars)) != before:
        before = state
        both = stars.union(stars.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (both.join(least, "node").where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = (large.join(least, "high").where(F.col("low") != F.col("least"))
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
        stars = settle(moved.union(least).toDF("high", "low").distinct())
    return (nodes.join(stars.withColumnRenamed("high", "node"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())
