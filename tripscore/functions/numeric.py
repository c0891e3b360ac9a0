"""Numeric helpers that never raise on bad input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_rate(count, hours) -> Column:
    """count / hours; NULL when either is NULL or hours is not above 0."""
    h = _col(hours)
    return F.when(h > 0, _col(count) / h)


def missing_if_zero(c) -> Column:
    """NULL for a value equal to 0 (negative zero included), else the value."""
    col = _col(c)
    return F.when(col != 0, col)
