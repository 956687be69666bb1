"""Blank tests, trimming and text joining as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks (``trim`` removes spaces only)."""
    return F.regexp_replace(col(c), r"\A\s+|\s+\z", "")


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or white space only. Never NULL itself."""
    if isinstance(c, str) and c.isidentifier():
        return F.expr(rf"(`{c}` IS NULL OR CAST(`{c}` AS STRING) RLIKE r'\A\s*\z')")
    c = col(c)
    return c.isNull() | c.cast("string").rlike(r"\A\s*\z")


def not_blank(c: ColumnOrName) -> Column:
    return ~is_blank(c)


def blank_to_null(c: ColumnOrName) -> Column:
    """The value, or NULL when it is blank."""
    c = col(c)
    return F.when(not_blank(c), c)


def stripped_or_null(c: ColumnOrName) -> Column:
    """The value without surrounding white space, or NULL when it is blank."""
    return F.when(not_blank(c), strip_ws(c))


def first_available(*cols: ColumnOrName, default: Column | str | None = None) -> Column:
    """The first non-blank column, else ``default``."""
    parts = [blank_to_null(c) for c in cols]
    if default is not None:
        parts.append(default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(*parts)


def merge_text(*cols: ColumnOrName, sep: str = "\n") -> Column:
    """Join the non-empty texts with ``sep``; NULL when none is present."""
    joined = F.concat_ws(sep, *[F.nullif(col(c), F.lit("")) for c in cols])
    return F.nullif(joined, F.lit(""))


def truncate(c: ColumnOrName, n: int) -> Column:
    """The first ``n`` code points."""
    return F.substring(col(c), 1, n)


def sanitize_newlines(c: ColumnOrName, replacement: str = " ") -> Column:
    """Flatten carriage returns and line feeds, for targets that cannot hold multi-line text."""
    return F.regexp_replace(col(c), r"\r\n|\r|\n", replacement)
