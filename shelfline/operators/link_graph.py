"""How important the nodes of a link graph are, by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.ingest import materialise


def rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of ``nodes`` (code) over ``links`` (code, target), both without repeats: code, rank, links_in.

    A node passes ``damping`` of its rank on to its targets in equal parts, or to all nodes if it has none;
    the rest is spread evenly. Ranks add up to 1. Passes over the links go on until one moves less than
    ``tolerance`` of all rank; they sum what reaches a node before it is shuffled, so a node that everyone
    links to is no bottleneck.
    """
    targets = links.groupBy("code").agg(F.collect_list("target").alias("targets"))
    links_in = links.groupBy(F.col("target").alias("code")).agg(F.count("*").alias("links_in"))
    graph = materialise(nodes.join(targets, "code", "left").join(links_in, "code", "left").select("code", "targets", F.coalesce("links_in", F.lit(0)).alias("links_in")))
    of_unlinked = F.sum(F.when(F.col("targets").isNull(), F.col("rank")).otherwise(0.0))
    size = graph.count()
    ranks, moved = graph.withColumn("rank", F.lit(1 / max(size, 1))), 1.0
    unlinked = ranks.agg(of_unlinked).first()[0]
    while size and moved > tolerance:
        received = ranks.select(F.explode("targets").alias("code"), (F.col("rank") / F.size("targets")).alias("part")).groupBy("code").agg(F.sum("part").alias("received"))
        new = F.lit((1 - damping + damping * unlinked) / size) + damping * F.coalesce("received", F.lit(0.0))
        ranks = materialise(ranks.join(received, "code", "left").select("code", "targets", "links_in", new.alias("rank"), F.col("rank").alias("before")))
        unlinked, moved = ranks.agg(of_unlinked, F.sum(F.abs(F.col("rank") - F.col("before")))).first()
    return ranks.select("code", "rank", "links_in")
