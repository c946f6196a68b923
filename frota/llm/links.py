"""Classes and numbers of links, from links that were found group by group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.operators.components import connected_components

#: What a comparison of groups yields for each node that has links there: how
#: many rows it is linked with, and a node that its links reach.
FOUND = "node long, links long, root long"


def classes(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """(node, class_id, n_links) for all nodes (node, first_id, copies).

    class_id is the smallest first_id that links reach; the copies of a node
    are linked with one another.
    """
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (nodes.select("node", "first_id", "copies").join(groups, "node", "left").join(links, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return placed.join(lowest, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
