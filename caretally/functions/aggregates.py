"""Aggregate functions with the null handling that the funder's statistics require."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Return the sum as a double, ignoring nulls, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def min_or_null(column: str, over: WindowSpec | None = None) -> Column:
    """Return the minimum over a group or window, or null if any value is null."""
    min_value = F.min(column)
    all_not_null = F.bool_and(F.isnotnull(column))
    if over is not None:
        min_value = min_value.over(over)
        all_not_null = all_not_null.over(over)
    return F.when(all_not_null, min_value)
