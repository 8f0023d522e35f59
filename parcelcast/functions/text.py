"""Small text helpers shared by the feature and validation functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as outer white space: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove outer white space (not only spaces) from a string column."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only; NULL stays NULL."""
    return F.length(strip_ws(col)) == 0
