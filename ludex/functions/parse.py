"""Parsing typed text from web forms.

Integer fields accept what Python's `int()` accepts from a form: optional surrounding white
space, an optional sign and decimal digits of any script (a full-width `９` is 9), fitting in
64 bits. Dates must be exactly `YYYY-MM-DD` and name a real day. Everything is a built-in
column expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import strip_whitespace

# Every decimal digit Unicode knows (category Nd), with its ASCII digit, derived from the
# Unicode database so that one translate() maps any script's digits to 0-9.
_NON_ASCII_DIGITS = [
    chr(i) for i in range(128, sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Nd"
]
DIGITS_FROM = "".join(_NON_ASCII_DIGITS)
DIGITS_TO = "".join(str(unicodedata.decimal(c)) for c in _NON_ASCII_DIGITS)


def parse_integer(text: Column) -> Column:
    """BIGINT value of an integer typed in a form, or null when it is not one."""
    ascii_digits = F.translate(strip_whitespace(text), DIGITS_FROM, DIGITS_TO)
    return F.when(ascii_digits.rlike(r"^[+-]?[0-9]+$"), ascii_digits.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """DATE of text written exactly as YYYY-MM-DD naming a real day, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
