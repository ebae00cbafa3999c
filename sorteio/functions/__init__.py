"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from sorteio.functions.text import clean_text, trim_unicode
from sorteio.functions.parse import (
    is_number_text, parse_amount, parse_day_first_date, parse_double, parse_iso_date,
)
from sorteio.functions.dates import calendar_attributes, landing_day, month_number, month_of_number, month_start
from sorteio.functions.bands import age_band
from sorteio.functions.formatting import format_brazilian

__all__ = [
    "clean_text", "trim_unicode", "is_number_text", "parse_amount", "parse_day_first_date",
    "parse_double", "parse_iso_date", "calendar_attributes", "landing_day", "month_number",
    "month_of_number", "month_start",
     "age_band", "format_brazilian",
]
