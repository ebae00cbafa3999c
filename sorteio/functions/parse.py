"""Parsing of dates and amounts that arrive as text.

Bad values become NULL and the row is kept; nothing here raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sorteio.functions.text import WHITESPACE, clean_text

# An optionally signed decimal number with a dot separator and an optional exponent.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{_NUMBER}$"

# yyyy-MM-dd, alone or followed by a space or T and HH:mm:ss with an optional fraction.
_ISO_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?)?"

# Day-first d/M/yyyy with one or two digits for day and month.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _between_spaces(c: Column | str, pattern: str) -> Column:
    """The first group of ``pattern`` if it matches all of the trimmed text, otherwise empty text.

    One pass over the raw text: a value that is trimmed, tested and then parsed would be
    trimmed anew for each of its uses.
    """
    return F.regexp_extract(F.col(c) if isinstance(c, str) else c, f"^[{WHITESPACE}]*{pattern}[{WHITESPACE}]*\\z", 1)


def number_of(c: Column | str) -> Column:
    """The number in raw text, still as text; empty if there is none (NULL for NULL)."""
    return _between_spaces(c, f"({_NUMBER})")


def is_number_text(c: Column) -> Column:
    """True when cleaned text is a decimal number (NULL for NULL)."""
    return c.rlike(NUMBER_PATTERN)


def number_to_decimal(t: Column, precision: int = 12, scale: int = 2) -> Column:
    """Number text to a decimal rounded half away from zero; NULL on overflow.

    Spark's cast gives NULL for a zero written with a large exponent
    (``0E40``), so a zero value is taken from the double reading.
    """
    exact = t.try_cast(f"decimal({precision},{scale})")
    return F.coalesce(exact, F.when(t.try_cast("double") == 0, F.lit(0).cast(f"decimal({precision},{scale})")))


def parse_amount(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    Anything that is not a number, and values that overflow after rounding,
    become NULL.
    """
    return number_to_decimal(number_of(c), precision, scale)


def parse_double(c: Column | str) -> Column:
    """Text to double, NULL unless it is a decimal number."""
    t = clean_text(c)
    return F.when(is_number_text(t), t.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """ISO date text (time of day allowed and dropped) to a date; impossible dates are NULL."""
    return _between_spaces(c, _ISO_DATE).try_cast("date")


def parse_day_first_date(c: Column | str) -> Column:
    """Day-first ``d/M/yyyy`` text to a date; impossible dates are NULL."""
    t = clean_text(c)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "d/M/yyyy"))
