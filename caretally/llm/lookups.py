"""Skew-tolerant joins of a large DataFrame to a narrow lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.joins import join_null_safe
from caretally.operators.partitioning import shuffle_partitions

# Maximum number of rows to broadcast, assuming a few fixed-width columns.
BROADCAST_ROWS = 1_000_000
PROBE_FRACTION = 0.01


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table, broadcasting it if small and otherwise using ``skewed_join``."""
    if table.count() <= BROADCAST_ROWS:
        return join_null_safe(df, F.broadcast(table), [key], how)
    return skewed_join(df, table, key, how)


def skewed_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed data, using a broadcast join for hot keys and a shuffle join for the rest.

    A key is hot if it would fill half a shuffle partition, so the broadcast has at most twice as
    many rows as there are partitions. Hot keys are detected by sampling, which affects only
    performance. The join is null-safe, and null is always treated as a hot key.
    """
    limit = 2 * shuffle_partitions(df)
    sample_df = df.select(key).sample(PROBE_FRACTION, seed=0)
    top_counts = sample_df.rollup(key).count().orderBy(F.desc("count")).take(limit + 1)
    hot_keys = [
        k
        for k, count in top_counts
        if k is not None and count * limit > top_counts[0][1]
    ]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    hot_df = join_null_safe(
        df.filter(is_hot), F.broadcast(table.filter(is_hot)), [key], how
    )
    return hot_df.union(join_null_safe(df.filter(~is_hot), table, [key], how))
