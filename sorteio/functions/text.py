"""Text cleaning: Unicode-aware trimming and null tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Text that means "no value" once trimmed, besides the empty string.
NULL_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` strips spaces only)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trim, then turn empty text and null tokens into NULL; case and inner text are kept."""
    t = trim_unicode(c)
    return F.when((t == "") | t.isin(*null_tokens), F.lit(None).cast("string")).otherwise(t)
