"""Text expressions: white-space trimming, blank tests, keys and patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark's trim() removes only spaces; business text also carries tabs, line
# breaks and no-break spaces. White space here is the Unicode white-space set
# (the Java regex engine reads the \x and \u escapes).
_WS_CLASS = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EDGE_WS = rf"^{_WS_CLASS}+|{_WS_CLASS}+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space."""
    return c.isNull() | (strip(c) == "")


def filled(c: Column) -> Column:
    return ~is_blank(c)



def fold_key(c: Column) -> Column:
    """Case-folded, trimmed key used for duplicate screens."""
    return F.lower(strip(c))


def leading_number(c: Column, kind: str | DataType) -> Column:
    """The number with which a text begins, NULL if it begins with none: ``1200 INR`` gives 1200."""
    return F.regexp_extract(c, r"^\s*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)", 1).try_cast(kind)


def read_in_part(c: Column) -> Column:
    """Whether a text begins with a number but goes on with something else, as ``1,200`` does."""
    return F.coalesce(leading_number(c, "double").isNotNull() & strip(c).try_cast("double").isNull(), F.lit(False))


def serial_number(c: Column) -> Column:
    """A serial stored as text, read as a whole number (NULL if not numeric)."""
    return c.try_cast("decimal(38,0)")
