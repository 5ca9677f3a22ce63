"""Missing-value logic shared by the cleaning, profiling and quality operators.

Spark keeps NULL and NaN apart (``NaN >= 0`` is true), while a trip feed means
both as "no value". These helpers treat NaN as missing for floating columns.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def is_missing(name: str, data_type: T.DataType) -> Column:
    """True when the value is NULL, or NaN for a floating column."""
    c = F.col(name)
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(name: str, data_type: T.DataType) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    c = F.col(name)
    if is_floating(data_type):
        return F.when(~F.isnan(c), c)
    return c


def holds(condition: Column) -> Column:
    """A rule that a NULL comparison fails: NULL becomes false."""
    return F.coalesce(condition, F.lit(False))
