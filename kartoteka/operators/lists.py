"""Ordered per-parent lists: diagnosis code lists, note roll-ups, prescribed drugs.

Each list is built by one aggregation keyed by the parent, with an explicit total order on the child key, so
the result never depends on shuffle order. Children are aggregated before they meet the parent, so a parent
with several child collections never multiplies its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(child: DataFrame, parent: str, order: list[str | Column], value: str | Column,
                 name: str = "items") -> DataFrame:
    """(parent, name array) with the values of each parent's children sorted by ``order``; repeats kept."""
    value_col = F.col(value) if isinstance(value, str) else value
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    entries = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], value_col.alias("_v"))
    return (child.where(F.col(parent).isNotNull()).groupBy(parent)
            .agg(F.array_sort(F.collect_list(entries)).alias("_l"))
            .select(parent, F.transform("_l", lambda e: e["_v"]).alias(name)))


def code_list(child: DataFrame, parent: str, order: list[str | Column], code: str | Column,
              name: str = "codes", sep: str = ",") -> DataFrame:
    """Comma-joined codes per parent in child order; the first code is the main one."""
    return (ordered_list(child, parent, order, code, "_items")
            .select(parent, F.array_join("_items", sep).alias(name), F.size("_items").cast("int").alias(f"n_{name}")))


def head_tail(items: Column, sep: str = ",") -> tuple[Column, Column]:
    """The first element, and the rest joined by ``sep`` (NULL when there is no rest)."""
    rest = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(1)))
    return F.get(items, 0), F.when(F.size(items) > 1, F.array_join(rest, sep))
