"""Extract substrings from text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def extract_pattern(column: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first regex match, or null if nothing is captured."""
    return F.nullif(F.regexp_extract(as_column(column), pattern, 1), F.lit(""))


def extract_between(column: ColumnOrName, left: str, right: str) -> Column:
    """Extract the second ``left``-delimited field up to its first ``right`` delimiter, and trim whitespace.

    Return null if ``left`` is not found.
    """
    text = as_column(column)
    field = F.substring_index(F.split_part(text, F.lit(left), F.lit(2)), right, 1)
    return F.when(text.contains(left), F.btrim(field, F.lit(WHITESPACE)))


def prefix(column: ColumnOrName, length: int = 1) -> Column:
    """Return the first ``length`` characters of a code, such as a ticket's series letter."""
    return F.substring(as_column(column), 1, length)
