"""Helpers for selecting the top row per group using only fixed-width aggregation buffers.

A string or struct buffer forces a sort-based aggregation, both before and after the shuffle.
Encoding strings as integers and splitting up a two-part sort key lets Spark use hash aggregation.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits stored per integer. They are prefixed with a 1 to preserve leading zeros.
_DIGITS = 15


def encode_as_numbers(text: Column | str, count: int) -> list[Column]:
    """Encode a string as ``count`` bigints. Two hold 15 bytes; a string that does not fit raises."""
    length_error = F.raise_error(
        F.concat(F.lit(f"too long for {count} numbers: "), text)
    )
    hex_digits = F.when(
        2 * F.octet_length(text) > count * _DIGITS, length_error
    ).otherwise(F.hex(text))
    chunks = (F.substring(hex_digits, 1 + i * _DIGITS, _DIGITS) for i in range(count))
    return [
        F.conv(F.concat(F.lit("1"), chunk), 16, 10).cast("bigint") for chunk in chunks
    ]


def decode_to_text(*numbers: Column | str) -> Column:
    """Decode the output of ``encode_as_numbers`` back to the original string."""
    chunks = (F.substring(F.hex(number), 2, _DIGITS) for number in numbers)
    return F.unhex(F.concat(*chunks)).cast("string")


def min_by_rank(
    value: str, rank: Column, ranks: Iterable[int], position: Column
) -> Column:
    """Aggregate to the ``value`` of the row with the lowest rank, breaking ties by lowest position.

    ``value`` must be numeric and non-null. ``ranks`` lists the few possible ranks in ascending order.
    """
    return F.coalesce(
        *(F.min_by(value, F.when(rank == rank_value, position)) for rank_value in ranks)
    )
