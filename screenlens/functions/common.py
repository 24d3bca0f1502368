"""Small shared helpers for Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 (never NULL) on empty input."""
    return F.count_if(cond)


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), keeping inner text as is."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")
