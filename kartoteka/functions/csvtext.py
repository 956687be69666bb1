"""';'-separated CSV records built as Column expressions.

A value holding the separator, a double quote, a carriage return or a line feed is wrapped in double quotes
with inner quotes doubled; any other value is written as it is. NULL and '' both become nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col

SEPARATOR = ";"


def csv_field(c: ColumnOrName, sep: str = SEPARATOR) -> Column:
    s = col(c).cast("string")
    needs_quotes = s.contains(sep) | s.contains('"') | s.contains("\r") | s.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(s)


def csv_line(cols: list[ColumnOrName], sep: str = SEPARATOR) -> Column:
    """One CSV record of the columns, in order."""
    return F.concat_ws(sep, *[csv_field(c, sep) for c in cols])
