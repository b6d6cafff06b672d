"""Assigns global row numbers in sort order without moving the data to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.partitioning import shuffle_partitions
from caretally.sources.parquet import stage

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


def with_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``position``, a zero-based row number in ``order_by`` order, nulls first.

    Ties are broken arbitrarily and spread across partitions, so they do not cause skew. Only one
    count per partition is collected to the driver. The row numbers are materialized, so they are
    stable across task retries.
    """
    num_partitions = shuffle_partitions(df)
    with_tiebreaker = stage(df.withColumn("position", F.monotonically_increasing_id()))
    ranked = stage(
        with_tiebreaker.repartitionByRange(num_partitions, *order_by, "position")
        .sortWithinPartitions(*order_by)
        .withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(ranked.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions)), initial=0
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return ranked.withColumn(
        "position", partition_offset + F.col("position") % (1 << _ROW_BITS)
    )
