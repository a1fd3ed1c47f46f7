"""Validation of counts that arrive as text.

A count is valid when, without surrounding white space, it is an optional minus
sign followed by digits and fits the target integer type. Thousands dots
(``1.234``), decimal commas (``12,0``), placeholders (``n/d``, ``-``) and values
out of range are not counts; zero and negative corrections are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"

# Characters treated as surrounding white space: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def valid_count(col: Column | str, type_name: str = "bigint") -> Column:
    """The integer a text field holds, or NULL when it is not a valid count."""
    text = strip_ws(col)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def count_or_zero(col: Column | str) -> Column:
    """A valid count, with anything missing or unreadable read as 0."""
    return F.coalesce(valid_count(col), F.lit(0).cast("bigint"))


def is_present(col: Column | str) -> Column:
    """True when the field holds something other than white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (strip_ws(c) != "")
