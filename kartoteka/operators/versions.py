"""Repeated and re-exported rows: one row per version, or the latest version per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import revision_rank

VERSION_KEY = ["id", "last_revision"]


def distinct_versions(df: DataFrame, key: list[str] = VERSION_KEY) -> DataFrame:
    """One row per version key. Rows equal in the key are identical copies, so any copy may stand for all.

    Project to the needed columns first: the deduplication then shuffles only those columns, partially
    aggregated on the map side.
    """
    return df.dropDuplicates(key)


def latest_per_key(df: DataFrame, key: str = "id", rank: Column | None = None) -> DataFrame:
    """The winning row per key, all columns unchanged.

    The default rank orders by ``last_revision`` read as a timestamp; NULL or unparsable stamps rank below
    every valid one, and among those the greatest text wins. ``max_by`` is combined map-side, so a key
    that arrives many times costs no more than its number of partitions.
    """
    rank = rank if rank is not None else revision_rank("last_revision")
    cols = df.columns
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), rank).alias("_w")).select("_w.*")
