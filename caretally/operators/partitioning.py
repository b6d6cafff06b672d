"""Explicit repartitioning for cases that adaptive query execution (AQE) cannot anticipate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE would size the partitions from the data before it expands. Without keys this uses
    round-robin partitioning, which requires a sort; passing near-unique keys avoids that sort.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def repartition_isolating(df: DataFrame, is_isolated: Column, key: str) -> DataFrame:
    """Like ``repartition_evenly``, but rows matching ``is_isolated`` get separate partitions."""
    num_partitions = shuffle_partitions(df)
    partition_id = F.pmod(F.hash(key), F.lit(num_partitions)) + F.when(
        is_isolated, num_partitions
    ).otherwise(0)
    return df.repartitionById(2 * num_partitions, partition_id)
