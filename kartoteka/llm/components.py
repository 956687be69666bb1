"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartoteka.llm.tables import staged


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node among it and them: those above the node, or those below and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b <= a")
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = near.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is linked with, for every node of edges ``a``, ``b`` but the least ones.

    Alternates two star steps until nothing changes. Each takes a few joins on single nodes, and the number of rounds grows with
    the logarithm of the graph's size. Edges may repeat and come in any direction.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    seen = None
    while True:
        edges = staged(star(star(edges, True), False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
