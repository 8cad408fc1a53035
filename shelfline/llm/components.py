"""Connected components of a graph given as a table of edges, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them, the node itself included.

    The large step moves the neighbours above a node, the small step the node and those below it.
    """
    if large:
        links = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        moved = links.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = stored(down.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = down.join(low, "a").select("b", "low").union(low.select("a", "low")).toDF("a", "b")
    return stored(moved.where("a != b").distinct(), "edges")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every edge leads straight down to its component's smallest node.

    ``edges`` lead from larger to smaller nodes. They are stars if no node has two edges down, or
    edges both up and down.
    """
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1 AND down > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node above its component's smallest.

    ``edges`` has two long columns a and b. Rows with a null, loops and repeated rows change nothing;
    nodes that are not in the result are components of their own or the smallest of one. Each step
    is written to the checkpoint folder, so lost executors cost one step at most.
    """
    edges = edges.toDF("a", "b").where("a != b")
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(current):
        current = _star(_star(current, large=True), large=False)
    return current.toDF("node", "component")
