"""Strict parsing and rendering of the export's date and time texts.

Values are validated by shape first and by calendar second, so a bare year, an offset or an impossible day
(``02-30``) never becomes a timestamp. Rendering works on the validated text itself, so no time zone is
ever applied to these wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col, is_blank, strip_ws

# yyyy-MM-dd, optionally followed by 'T' or a space, HH:mm:ss and a fraction of 1 to 6 digits.
TIMESTAMP_SHAPE = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
# yyyy-MM-dd'T'HH:mm:ss with an optional fraction of up to 6 digits (revision stamps).
REVISION_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DATE_SHAPE = r"\A\d{4}-\d{2}-\d{2}\z"
DMY_SHAPE = r"\A\d{2}\.\d{2}\.\d{4}\z"
# H:mm, HH:mm or HH:mm:ss
TIME_SHAPE = r"\A(\d{1,2}:\d{2}|\d{2}:\d{2}:\d{2})\z"


def _second_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' from a shape-checked text (midnight for a bare date)."""
    return F.concat(F.substring(c, 1, 10), F.lit(" "),
                    F.when(F.length(c) > 10, F.substring(c, 12, 8)).otherwise(F.lit("00:00:00")))


def parse_timestamp_text(c: ColumnOrName, shape: str = TIMESTAMP_SHAPE) -> Column:
    """``timestamp_ntz`` to the second, or NULL when the text is blank, mis-shaped or not a real time."""
    c = col(c)
    return F.when(c.rlike(shape), _second_text(c).try_cast("timestamp_ntz"))


def render_timestamp_text(c: ColumnOrName, shape: str = TIMESTAMP_SHAPE) -> Column:
    """'yyyy-MM-dd HH:mm:ss', fraction dropped and a bare date at midnight; NULL when unparsable."""
    c = col(c)
    text = _second_text(c)
    return F.when(c.rlike(shape) & text.try_cast("timestamp_ntz").isNotNull(), text)


def timestamp_failed(c: ColumnOrName, shape: str = TIMESTAMP_SHAPE) -> Column:
    """True when the value is present but cannot be read as a timestamp."""
    c = col(c)
    return ~is_blank(c) & render_timestamp_text(c, shape).isNull()


def parse_date(c: ColumnOrName) -> Column:
    """A real ``yyyy-MM-dd`` date, else NULL."""
    c = col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dmy_date(c: ColumnOrName) -> Column:
    """A real ``dd.MM.yyyy`` date, else NULL."""
    c = col(c)
    return F.when(c.rlike(DMY_SHAPE), F.try_to_date(c, "dd.MM.yyyy"))


def normalize_time(c: ColumnOrName) -> Column:
    """'HH:mm:ss' from a trimmed H:mm, HH:mm or HH:mm:ss within a day, else NULL."""
    t = strip_ws(col(c))
    parts = F.split(t, ":")
    h = F.get(parts, 0).try_cast("int")
    m = F.get(parts, 1).try_cast("int")
    s = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    ok = t.rlike(TIME_SHAPE) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s))


def combine_date_time(date: ColumnOrName, time: ColumnOrName, blank_time: str | None) -> Column:
    """'yyyy-MM-dd HH:mm:ss' from a date and a time text.

    A blank time gives ``blank_time`` (for example '00:00:00'), or NULL when that is None; an unparsable
    time or an invalid date gives NULL.
    """
    date, time = col(date), col(time)
    day = F.when(parse_date(date).isNotNull(), date)
    clock = F.when(is_blank(time), F.lit(blank_time) if blank_time is not None else F.lit(None).cast("string")) \
        .otherwise(normalize_time(time))
    return F.concat(day, F.lit(" "), clock)


def revision_rank(c: ColumnOrName) -> Column:
    """A sortable key for revision stamps: valid stamps above invalid ones, then by time, then by text.

    NULL texts sort lowest of all.
    """
    c = col(c)
    frac = F.rpad(F.coalesce(F.regexp_extract(c, r"\.(\d*)\z", 1), F.lit("")), 6, "0")
    ts = F.when(c.rlike(REVISION_SHAPE), F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)))
    valid_ts = F.when(ts.try_cast("timestamp_ntz").isNotNull(), F.concat(ts, F.lit("."), frac))
    return F.struct(valid_ts.isNotNull().alias("valid"), valid_ts.alias("ts"), c.alias("text"))
