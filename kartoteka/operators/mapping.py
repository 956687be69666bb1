"""Target tables built from mapping rows that a user supplies.

A mapping row names a target column, its source and its type. Mappings are checked against the source tables first and then compiled into one
projection, which converts every value and collects those that fail.

Sources are column names. ``a|b`` takes the first value that isn't blank, and ``link.column`` reads the row that a key column points at. Types:

* ``integer``: digits with an optional minus, white space around them allowed
* ``timestamp``: a real date, or date and time, written as ``yyyy-MM-dd HH:mm:ss``
* ``code``: the target code that the code tables have for the value, white space around it ignored
* ``flag``: ``True`` and ``False`` as ``1`` and ``0``
* ``text(n)``: the value unchanged, of at most ``n`` characters
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strip_ws
from ..functions.timestamps import render_timestamp_text
from .lookups import lookup

STAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
INTEGER = r"\A\s*-?[0-9]+\s*\z"
TEXT = re.compile(r"text\(([0-9]+)\)")
TYPES = ("integer", "timestamp", "code", "flag")


class MappingRow(NamedTuple):
    target: str
    source: str
    type: str


class MappingError(ValueError):
    """A mapping that can't be used, with every row at fault."""


def mapping_rows(mapping: DataFrame | Iterable[tuple[str, str, str]]) -> list[MappingRow]:
    """The rows of a mapping, from a table with ``target``, ``source`` and ``type`` or from tuples in this order."""
    if isinstance(mapping, DataFrame):
        # A mapping has as many rows as a target has columns.
        mapping = mapping.select("target", "source", "type").collect()
    return [MappingRow(*row) for row in mapping]


def _faults(rows: list[MappingRow], columns: Callable[[str], list[str] | None]) -> list[str]:
    """What is wrong with each row. ``columns`` gives those of the table itself ('') or of a linked one, None for an unknown link."""
    faults, seen = [], set()
    for number, row in enumerate(rows, 1):
        def fault(text: str, number: int = number, row: MappingRow = row) -> None:
            faults.append(f"row {number} ({row.target}): {text}")

        if not row.target or row.target.lower() in seen:
            fault("repeated target column" if row.target else "no target column")
        seen.add((row.target or "").lower())
        if row.type not in TYPES and not TEXT.fullmatch(row.type or ""):
            fault(f"unknown type {row.type!r}")
        for part in (row.source or "").split("|"):
            link, _, column = part.rpartition(".")
            if column not in (columns(link) or []):
                fault(f"unknown source {part!r}")
    return faults


def _converted(kind: str, value: Column, code: Column | None) -> tuple[Column, Column]:
    """The target value, and whether the source value has one."""
    if kind == "integer":
        number = F.when(value.rlike(INTEGER), strip_ws(value).try_cast("bigint"))
        return number, number.isNotNull()
    if kind == "timestamp":
        stamp = render_timestamp_text(value, STAMP)
        return stamp, stamp.isNotNull()
    if kind == "code":
        return code["target_code"], code.isNotNull()
    if kind == "flag":
        return F.when(value == "True", "1").when(value == "False", "0"), value.isin("True", "False")
    fits = F.char_length(value) <= int(TEXT.fullmatch(kind)[1])
    return F.when(fits, value), fits


def map_table(name: str, tables: Callable[[str], DataFrame], links: Mapping[tuple[str, str], str], codes: DataFrame, mapping: DataFrame | Iterable[tuple[str, str, str]],
              model: str = "gabinet.{}") -> DataFrame:
    """One row for each row of the table ``name``: the target columns, ``failed`` and ``failures``.

    ``tables`` gives a table by its name and ``links`` the table that a key column points at, by table and column. ``codes`` has ``id``, ``model``,
    ``field``, ``source_value`` and ``target_code``; of several rows for a value the one with the lowest id counts, and a row without a code means that the
    value has none. Blank values, and those that fail, give NULL. ``failed`` lists the columns with a failed value, and ``failures`` each of them with
    the row's id, the value and the type.

    A mapping with an unknown source or type, or a repeated target column, raises an error that names its rows.
    """
    rows, table, linked = mapping_rows(mapping), tables(name), {}

    def columns(link: str) -> list[str] | None:
        if not link:
            return table.columns
        if (name, link) in links and link not in linked:
            linked[link] = tables(links[name, link])
        return linked[link].columns if link in linked else None

    if faults := _faults(rows, columns):
        raise MappingError("; ".join(faults))
    wide = table.select("id", F.struct("*").alias("own"))
    for link, dim in linked.items():
        wide = lookup(wide, dim.dropDuplicates(["id"]).select("id", F.struct("*").alias("row")), F.col(f"own.{link}"), {f"link {link}": "row"})
    choices = codes.where("source_value IS NOT NULL").select(F.struct("model", "field", strip_ws("source_value").alias("value")).alias("key"), "id", "target_code")
    choices = choices.groupBy("key").agg(F.min_by(F.struct("target_code"), "id").alias("code"))
    values, results = [], []
    for number, row in enumerate(rows):
        parts = []
        for part in row.source.split("|"):
            link, _, column = part.rpartition(".")
            value = blank_to_null((F.col(f"link {link}") if link else F.col("own"))[column].cast("string"))
            source = model.format(links[name, link] if link else name)
            parts.append(F.when(value.isNotNull(), F.struct(value.alias("value"), F.struct(F.lit(source).alias("model"), F.lit(column).alias("field"), strip_ws(value).alias("value")).alias("key"))))
        values.append(F.coalesce(*parts).alias(f"value {number}"))
    wide = wide.select("id", *values)
    for number, row in enumerate(rows):
        if row.type == "code":
            wide = lookup(wide, choices, F.col(f"value {number}")["key"], {f"code {number}": "code"}, dim_key="key")
        value = F.col(f"value {number}")["value"]
        result, good = _converted(row.type, value, F.col(f"code {number}") if row.type == "code" else None)
        failure = F.struct(F.col("id").alias("row_id"), F.lit(row.target).alias("column"), value.alias("value"), F.lit(row.type).alias("type"))
        results.append((result.alias(row.target), F.when(value.isNotNull() & ~F.coalesce(good, F.lit(False)), failure)))
    failures = F.array_compact(F.array(*[failure for _, failure in results]))
    return wide.select(*[result for result, _ in results], F.array_sort(F.transform(failures, lambda f: f["column"])).alias("failed"), failures.alias("failures"))
