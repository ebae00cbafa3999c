"""Brazilian number formatting for report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_brazilian(value: Column, decimals: int) -> Column:
    """Dot as thousands separator, comma as decimal separator (1.234.567,50)."""
    return F.translate(F.format_number(value, decimals), ",.", ".,")
