"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_corpus(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full cleaned ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), clean_text(), *extra_cols
    )


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Without this, an expression referenced in an array function's lambda is recomputed per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""
    highest_bit = F.floor(F.log2(F.size(sorted_array) + 1)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace the binary ``ids`` column with its CRC-32 checksum, ``ids_crc32``."""
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
