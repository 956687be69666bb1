"""Lookups that keep every driving row, and reports of broken links.

All joins are equi-joins. Catalyst broadcasts a dimension only when its estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks that at runtime; larger dimensions use a
sort-merge join whose skewed partitions AQE splits. Dimensions are reduced to one row per key before the join,
so a lookup never multiplies driving rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_tags = count()


def lookup(df: DataFrame, dim: DataFrame, fk: str | Column, cols: dict[str, str], dim_key: str = "id",
           found: str | None = None) -> DataFrame:
    """Left-join ``dim`` on ``fk = dim_key`` and add ``cols`` (output name -> dimension column).

    ``dim_key`` must be unique in ``dim``. ``found`` names an optional boolean column telling whether a
    dimension row matched.
    """
    fk_col = F.col(fk) if isinstance(fk, str) else fk
    tag = f"_lookup_key_{next(_tags)}"
    right = dim.select(F.col(dim_key).alias(tag), *[F.col(src).alias(out) for out, src in cols.items()])
    if found:
        right = right.withColumn(found, F.lit(True))
    joined = df.join(right, fk_col == F.col(tag), "left").drop(tag)
    if found:
        joined = joined.withColumn(found, F.coalesce(F.col(found), F.lit(False)))
    return joined


def orphans(df: DataFrame, fk: str, dim: DataFrame, source: str, row_id: str = "id",
            dim_key: str = "id") -> DataFrame:
    """Rows whose non-NULL ``fk`` matches no ``dim_key``: (source, column, row_id, key), one per distinct row."""
    keys = dim.select(F.col(dim_key).alias("_key"))
    return (df.where(F.col(fk).isNotNull())
            .select(F.col(row_id).alias("row_id"), F.col(fk).alias("key"))
            .join(keys, F.col("key") == F.col("_key"), "left_anti")
            .select(F.lit(source).alias("source"), F.lit(fk).alias("column"), "row_id", "key")
            .distinct())


def link_orphans(links: list[tuple[str, DataFrame, str, str, DataFrame]], row_id: str = "id",
                 dim_key: str = "id") -> DataFrame:
    """Broken links of many (source name, source rows, foreign key, target name, target rows) at once.

    All references are checked against all target keys in one anti-join on (target, key), so the whole
    check costs one shuffle per side however many links there are. Output as :func:`orphans`.
    """
    refs = reduce(DataFrame.unionByName, [
        rows.where(F.col(fk).isNotNull()).select(
            F.lit(source).alias("source"), F.lit(fk).alias("column"), F.col(row_id).alias("row_id"),
            F.col(fk).alias("key"), F.lit(target).alias("_target"))
        for source, rows, fk, target, _ in links])
    targets = {target: dim for _, _, _, target, dim in links}
    keys = reduce(DataFrame.unionByName, [
        dim.select(F.lit(target).alias("_t"), F.col(dim_key).alias("_k")) for target, dim in targets.items()])
    match = (F.col("_target") == F.col("_t")) & (F.col("key") == F.col("_k"))
    return refs.join(keys, match, "left_anti").select("source", "column", "row_id", "key").distinct()


def exists_flag(df: DataFrame, fk: str, other: DataFrame, other_key: str, name: str) -> DataFrame:
    """``name`` is True when some row of ``other`` has ``other_key = fk``; ``other_key`` may repeat."""
    keys = other.select(F.col(other_key).alias("_ek")).where(F.col("_ek").isNotNull()).distinct() \
        .withColumn(name, F.lit(True))
    return (df.join(keys, F.col(fk) == F.col("_ek"), "left").drop("_ek")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def verified_reference(df: DataFrame, fk: str, other: DataFrame, other_key: str, name: str) -> DataFrame:
    """``name`` holds ``fk`` only when it exists among ``other_key`` values (which may repeat), else NULL."""
    flagged = exists_flag(df, fk, other, other_key, "_exists")
    return flagged.withColumn(name, F.when(F.col("_exists"), F.col(fk))).drop("_exists")


def apply_crosswalk(df: DataFrame, crosswalk: DataFrame, source_col: str, target_col: str,
                    cw_source: str = "source_id", cw_target: str = "target_id") -> DataFrame:
    """Fill ``target_col`` from a crosswalk of source ids to ids assigned by the target system.

    The crosswalk is reduced to one target id per source id (the smallest), so rows never multiply; rows
    without an entry keep their current value.
    """
    cw = (crosswalk.where(F.col(cw_source).isNotNull())
          .groupBy(F.col(cw_source).cast("string").alias("_src"))
          .agg(F.min(F.col(cw_target).cast("string")).alias("_tgt")))
    joined = df.join(cw, F.col(source_col).cast("string") == F.col("_src"), "left")
    current = F.col(target_col) if target_col in df.columns else F.lit(None).cast("string")
    return joined.withColumn(target_col, F.coalesce(F.col("_tgt"), current)).drop("_src", "_tgt")
