"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node is connected to: (node, component).

    ``links`` has the long columns a and b; direction, repeats, self-links and
    nulls don't matter. Every step hooks nodes to the smallest neighbour they
    know, first the larger neighbours and then the smaller ones, until the links
    are stars around the smallest node of each component. A node's neighbours
    are only aggregated and joined, never gathered into one row.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and node > low")
        .distinct()
    )
    while not _stars(edges):
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("root"))
        large = stored(
            both.join(least, "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.least("root", "node").alias("low"))
        )
        least = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(least, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        edges = stored(small.unionByName(least.select("node", F.col("root").alias("low"))).distinct())
    return edges.select("node", F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    if not edges.join(edges.select(F.col("low").alias("node")), "node", "left_semi").isEmpty():
        return False
    return edges.groupBy("node").count().where("count > 1").isEmpty()
