"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a``, ``b``).

    Each round maps every node to its smallest neighbour or itself and draws the edges
    between the images, until none is left.  Nodes should be hashes: then a fixed
    share of them disappears in each round, also along chains, and the rounds grow
    with the logarithm of the graph.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    nodes = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.min("b").alias("low"))
                          .select(F.col("a").alias("node"), F.least("a", "low").alias("image")), "images")
        if nodes is None:
            nodes = smallest.select("node", F.col("image").alias("component"))
        else:
            image = smallest.select(F.col("node").alias("component"), "image")
            nodes = stored(nodes.join(image, "component", "left").select(
                "node", F.coalesce("image", "component").alias("component")), "nodes")
        a = smallest.select(F.col("node").alias("a"), F.col("image").alias("a_image"))
        b = smallest.select(F.col("node").alias("b"), F.col("image").alias("b_image"))
        before, edges = edges, stored(
            edges.join(a, "a").join(b, "b").where("a_image <> b_image")
            .select(F.least("a_image", "b_image").alias("a"), F.greatest("a_image", "b_image").alias("b"))
            .distinct(), "edges")
        discard(before)
    if nodes is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes
