"""Checks of national IDs (PESEL), licence numbers, phones, postcodes and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col

# PESEL check-digit weights, applied to all 11 digits; a valid sum is divisible by 10.
PESEL_WEIGHTS = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1)
PESEL_SHAPE = r"\A[0-9]{11}\z"
# Default formats: licence number of 7 digits with an optional letter, postcode NN-NNN,
# phone of 9 to 15 digits once spaces, dashes and one leading '+' are removed.
LICENCE_SHAPE = r"\A[0-9]{7}[A-Za-z]?\z"
POSTCODE_SHAPE = r"\A[0-9]{2}-[0-9]{3}\z"
PHONE_DIGITS_SHAPE = r"\A[0-9]{9,15}\z"
EMAIL_SHAPE = r"\A[^@\s]+@[^@\s]+\z"


def pesel_format_ok(c: ColumnOrName) -> Column:
    return F.coalesce(col(c).rlike(PESEL_SHAPE), F.lit(False))


def _digit(c: Column, i: int) -> Column:
    return F.substring(c, i, 1).cast("int")


def pesel_checksum_ok(c: ColumnOrName) -> Column:
    """True when the weighted digit sum is divisible by 10; only meaningful once the format holds."""
    c = col(c)
    total = None
    for i, w in enumerate(PESEL_WEIGHTS, start=1):
        term = _digit(c, i) * F.lit(w)
        total = term if total is None else total + term
    return F.pmod(total, F.lit(10)) == 0


def pesel_valid(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(pesel_format_ok(c), pesel_checksum_ok(c)).otherwise(F.lit(False))


def pesel_problem(c: ColumnOrName) -> Column:
    """'format', 'checksum', or NULL for a valid PESEL."""
    c = col(c)
    return F.when(~pesel_format_ok(c), F.lit("format")) \
        .when(~pesel_checksum_ok(c), F.lit("checksum"))


def pesel_birth_date(c: ColumnOrName) -> Column:
    """The birth date encoded in a valid PESEL, NULL when it names no real date.

    Months are offset by 80, 0, 20, 40 or 60 for the 1800s, 1900s, 2000s, 2100s and 2200s.
    """
    c = col(c)
    yy = F.substring(c, 1, 2).cast("int")
    mm = F.substring(c, 3, 2).cast("int")
    dd = F.substring(c, 5, 2).cast("int")
    century = (F.when(mm.between(81, 92), 1800).when(mm.between(1, 12), 1900).when(mm.between(21, 32), 2000)
               .when(mm.between(41, 52), 2100).when(mm.between(61, 72), 2200))
    month = mm - F.when(mm > 80, 80).when(mm > 60, 60).when(mm > 40, 40).when(mm > 20, 20).otherwise(0)
    text = F.format_string("%04d-%02d-%02d", century + yy, month, dd)
    return F.when(pesel_valid(c) & century.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def pesel_sex(c: ColumnOrName) -> Column:
    """'k' when the tenth digit is even, else 'm'; NULL for an invalid PESEL."""
    c = col(c)
    return F.when(pesel_valid(c), F.when(F.pmod(_digit(c, 10), F.lit(2)) == 0, "k").otherwise("m"))


def licence_ok(c: ColumnOrName) -> Column:
    """Practitioner licence number: 7 ASCII digits and an optional letter; NULL gives false."""
    return F.coalesce(col(c).rlike(LICENCE_SHAPE), F.lit(False))


def postcode_ok(c: ColumnOrName) -> Column:
    return F.coalesce(col(c).rlike(POSTCODE_SHAPE), F.lit(False))


def phone_digits(c: ColumnOrName) -> Column:
    """The phone with spaces and dashes removed and one leading '+' dropped."""
    return F.regexp_replace(F.regexp_replace(col(c), r"[ \-]", ""), r"\A\+", "")


def phone_ok(c: ColumnOrName) -> Column:
    return F.coalesce(phone_digits(c).rlike(PHONE_DIGITS_SHAPE), F.lit(False))


def email_ok(c: ColumnOrName) -> Column:
    """One '@' between non-empty parts without white space."""
    return F.coalesce(col(c).rlike(EMAIL_SHAPE), F.lit(False))
