"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    Alternates two steps until the edges form stars around the smallest nodes:
    first every larger neighbour of a node is tied to the node's smallest
    neighbour, then every smaller one is. A chain of n links takes about
    log(n) rounds. Nodes are compared, never gathered, so large components
    stay spread over all tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        tied = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        moved = tied.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.union(least).distinct().checkpoint()
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    stars = links.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())
