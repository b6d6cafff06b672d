"""CASE expressions built from lookup tables."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN from (condition, result) pairs. Chain ``otherwise`` to set a default."""
    first_case, *other_cases = cases
    case_expr = F.when(*first_case)
    for condition, result in other_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def map_by_value(column: Column, mapping: Mapping[Any, Any]) -> Column:
    """Return the mapped result for the key that equals the column's value."""
    return case_when((column == value, result) for value, result in mapping.items())


def map_by_substring(text: Column, mapping: Mapping[str, Any]) -> Column:
    """Return the mapped result for the first key that is a substring of ``text``."""
    return case_when(
        (text.contains(substring), result) for substring, result in mapping.items()
    )


def map_by_upper_bound(number: Column, mapping: Mapping[int, Any]) -> Column:
    """Return the mapped result for the first key that is greater than or equal to ``number``."""
    return case_when(
        (number <= upper_bound, result) for upper_bound, result in mapping.items()
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
