"""Recoding enumerations, flags, and censuses of coded values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ColumnOrName, col, not_blank, strip_ws


def code_map(table: dict[str, str]) -> Column:
    """A literal map column from a small, fixed code table."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])


def recode(c: ColumnOrName, table: dict[str, str], default: str | None = None) -> Column:
    """The code of a value; ``default`` (NULL when None) for a value the table does not cover."""
    hit = F.try_element_at(code_map(table), col(c))
    return F.coalesce(hit, F.lit(default)) if default is not None else hit


def flag(c: ColumnOrName, true_values: tuple[str, ...] = ("true",), false_values: tuple[str, ...] = ("false",),
         invert: bool = False, default: str | None = "0", symbols: tuple[str, str] = ("1", "0")) -> Column:
    """A yes/no text as '1'/'0' (or other ``symbols``), matched case-insensitively after trimming."""
    t = F.lower(strip_ws(col(c)))
    yes, no = symbols if not invert else symbols[::-1]
    out = F.when(t.isin(*true_values), F.lit(yes)).when(t.isin(*false_values), F.lit(no))
    return F.coalesce(out, F.lit(default)) if default is not None else out


def contains_flag(c: ColumnOrName, needle: str) -> Column:
    """'1' when the text contains ``needle`` (case matters), else '0'; NULL gives '0'."""
    return F.when(F.coalesce(col(c).contains(needle), F.lit(False)), F.lit("1")).otherwise(F.lit("0"))


def value_census(df: DataFrame, cols: list[str], id_col: str = "id") -> DataFrame:
    """Every distinct value of each coded column, NULL included: rows holding it and distinct ids among them."""
    long = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_c")) \
        .select(id_col, "_c.column", "_c.value")
    return (long.groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("visits")))


def unmapped_values(df: DataFrame, source: str, column: str, allowed: tuple[str, ...] | list[str],
                    id_col: str = "id") -> DataFrame:
    """Trimmed, non-blank values of ``column`` outside ``allowed``: rows holding each and distinct ids."""
    value = strip_ws(F.col(column))
    return (df.where(not_blank(column)).select(id_col, value.alias("value"))
            .where(~F.col("value").isin(*allowed))
            .groupBy("value").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("ids"))
            .select(F.lit(source).alias("source"), F.lit(column).alias("column"), "value", "rows", "ids"))
