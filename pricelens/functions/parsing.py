"""Parsing printed prices, percentages, ratings and times into typed values.

Each parser guards the cast with a pattern so that text such as '12d' or
'NaN' never becomes a number; anything unparsable becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Plain decimal: an optional '-', digits and at most one '.'.
PLAIN_DECIMAL = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
# A number as a general decimal literal (sign and exponent allowed).
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Price dialects: which marks each retailer prints and how a comma reads.
#   comma_thousands_dhs    '1,299.00 Dhs'  remove Dhs, MAD, no-break spaces, spaces, commas
#   mad_comma_decimal      'MAD 899,50'    remove MAD and no-break spaces; comma is decimal
#   spaces_comma_decimal   '26 995,50 DH'  remove DH and spaces; comma is decimal
#   comma_decimal          '899,50'        remove spaces; comma is decimal (offers embedded in pages)
#   nbsp_comma_decimal_dh  '1 299,50 DH'   remove DH, no-break spaces, spaces; comma is decimal
#   spaces_dh              '26 995 DH'     remove spaces and DH (classified-ad import)
DIALECTS = {
    "comma_thousands_dhs": (("Dhs", "MAD", NBSP, " ", ","), False),
    "mad_comma_decimal": (("MAD", NBSP), True),
    "spaces_comma_decimal": (("DH", " "), True),
    "comma_decimal": ((" ",), True),
    "nbsp_comma_decimal_dh": (("DH", NBSP, " "), True),
    "spaces_dh": ((" ", "DH"), False),
}


def _strip_all(col: Column, marks: tuple[str, ...]) -> Column:
    for mark in marks:
        col = F.replace(col, F.lit(mark), F.lit(""))
    return col


def parse_price(text: Column, dialect: str) -> Column:
    """Printed price to double in one dialect; NULL when it does not parse."""
    marks, comma_decimal = DIALECTS[dialect]
    cleaned = _strip_all(text, marks)
    if comma_decimal:
        cleaned = F.replace(cleaned, F.lit(","), F.lit("."))
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double"))


def parse_price_by(text: Column, dialect: Column) -> Column:
    """Printed price parsed with the dialect named per row."""
    branches = None
    for name in DIALECTS:
        value = parse_price(text, name)
        branches = F.when(dialect == name, value) if branches is None else branches.when(dialect == name, value)
    return branches


def to_number(text: Column) -> Column:
    """Text to double when it is a decimal literal, else NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_percent(text: Column) -> Column:
    """'25%' or '-25%' to 25.0 or -25.0; other text to NULL."""
    return to_number(F.trim(F.replace(text, F.lit("%"), F.lit(""))))


def first_token(text: Column) -> Column:
    """The first white-space separated token."""
    return F.regexp_extract(text, r"^\s*(\S+)", 1)


def parse_rating(text: Column, decimal_comma: bool = False) -> Column:
    """First token of '4.3 out of 5' as a number."""
    token = first_token(text)
    if decimal_comma:
        token = F.replace(token, F.lit(","), F.lit("."))
    return to_number(token)


_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|\+00:00)?$"


def parse_timestamp(text: Column, default: Column | None = None) -> Column:
    """ISO-8601 with '+00:00', 'Z' or no zone (read as UTC), or epoch seconds.

    The session time zone must be UTC (see ``pricelens.session``).
    """
    t = F.trim(text)
    iso = F.when(t.rlike(_ISO),
                 F.concat_ws(" ", F.regexp_extract(t, _ISO, 1), F.regexp_extract(t, _ISO, 2))
                 .try_cast("timestamp"))
    # Later times than this don't fit into a timestamp.
    seconds = F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))
    epoch = F.when(seconds <= 9_223_372_036_854, F.timestamp_seconds(seconds))
    parsed = F.coalesce(iso, epoch)
    return parsed if default is None else F.coalesce(parsed, default)


def nan_to_null(col: Column) -> Column:
    """NaN read as NULL (NaN compares greater than every number in Spark)."""
    return F.when(~F.isnan(col), col)
