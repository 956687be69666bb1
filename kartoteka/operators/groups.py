"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def shared_key_links(keys: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between each ``id`` and the least id that has the same ``key``; a key of n ids gives n - 1 links."""
    least = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("_top")).where("b < _top")
    return keys.join(least, "key").where("id <> b").select(F.col("id").alias("a"), "b")


def _written(links: DataFrame) -> DataFrame:
    """Write the links to the shared folder and read them back, so that rounds don't repeat each other's work."""
    path = f"{run_folder(links.sparkSession, 'groups')}/links"
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _towards_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Link a node's neighbours above it, or itself and those below it, to the least node among them all."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upwards else both.where("b < a")
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = near.join(least, "a").where("b > a" if upwards else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upwards:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the least id that it is linked with through any chain, for every id of the links.

    Each round shortens all chains at once, so long chains take few rounds. Links may repeat and go in any direction.
    """
    links, seen = _written(links.where("a <> b").distinct()), None
    while True:
        links = _written(_towards_least(_towards_least(links, True), False))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            members = links.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
            return members.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct())
        seen = state
