"""String column expressions used by cleaning and enrichment.

All are native Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every cell: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space)
# plus the four information separators U+001C..U+001F.
OUTER_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer(c: Column) -> Column:
    """Remove white space of every kind from both ends of a string.

    ``trim(BOTH set FROM c)`` only looks at the ends, unlike a regular expression
    anchored at the end, which scans the whole of a long description.
    """
    return F.trim(c, F.lit(OUTER_SPACE))


def null_if_in(c: Column, values) -> Column:
    """NULL when the whole cell equals one of ``values`` (case-sensitive)."""
    return F.when(~c.isin(*values) | c.isNull(), c)


def keep_if_in(c: Column, values) -> Column:
    """Keep the cell only when it is one of ``values``; anything else becomes NULL."""
    return F.when(c.isin(*values), c)


def all_ascii_digits(c: Column) -> Column:
    """True when the string is non-empty and made of ASCII digits only.

    ``\\A`` and ``\\z`` anchor the whole string, so a trailing newline fails.
    """
    return c.rlike(r"\A[0-9]+\z")


def first_token(c: Column, sep: str) -> Column:
    """Text before the first ``sep`` (the whole value when absent), space-trimmed."""
    return F.trim(F.substring_index(c, sep, 1))


def last_token(c: Column, sep: str) -> Column:
    """Text after the last ``sep`` (the whole value when absent), space-trimmed."""
    return F.trim(F.substring_index(c, sep, -1))


def to_number(c: Column) -> Column:
    """Parse text as a double; unparseable text, NaN and infinities give NULL."""
    d = c.try_cast("double")
    return F.when(F.abs(d) < float("inf"), d)
