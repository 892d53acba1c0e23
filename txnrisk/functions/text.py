"""String normalization and regex matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalized(text_col: str) -> Column:
    """Trim and lowercase a string column, preserving accents."""
    return F.lower(F.btrim(text_col, F.lit(WHITE_SPACE)))


def matches(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")
