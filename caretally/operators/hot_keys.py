"""Detects hot keys that are too large for one task, such as a file shared by all walk-ins.

Windows and joins send all rows of a key to one task. To handle skew, window operators have an
alternative plan that pre-aggregates each key to one row per day, and joins salt the key. Results
are the same either way, so which keys are detected affects only performance.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import ROW_SEQ
from caretally.operators.joins import join_null_safe
from caretally.operators.partitioning import shuffle_partitions

# Keys with fewer rows than this are cheap to sort, regardless of their share of the table.
HOT_KEY_ROWS = 20_000
PROBE_FRACTION = 0.01

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The heavily skewed values of a string column, which may include null."""

    column: str
    values: tuple[str | None, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.values)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        key = F.col(self.column)
        is_non_null_hot = key.isNotNull() & key.isin(
            [value for value in self.values if value is not None]
        )
        return (
            is_non_null_hot | key.isNull() if None in self.values else is_non_null_hot
        )

    def route(self, df: DataFrame, usual: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to rows with a hot key and ``usual`` to the rest, and union the results."""
        if not self:
            return usual(df)
        is_hot = self.is_hot()
        return usual(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))

    def join(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Join on the column, salting hot keys by row position and replicating their matches."""
        if not self:
            return join_null_safe(left_df, right_df, [self.column], how)
        num_salts = F.when(self.is_hot(), shuffle_partitions(left_df)).otherwise(1)
        salted_df = left_df.withColumn("salt", F.pmod(F.hash(ROW_SEQ), num_salts))
        replicated_df = right_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_null_safe(
            salted_df, replicated_df, [self.column, "salt"], how
        ).drop("salt")


def could_be_hot(row_count: int) -> bool:
    """Return whether ``row_count`` is large enough to warrant hot key detection."""
    return row_count >= HOT_KEY_ROWS


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Estimate each string column's hot keys by sampling, in one job that reads only those columns.

    A key is hot if it has more rows than an average shuffle partition. Each column therefore has
    fewer hot keys than there are partitions, which bounds the rows collected to the driver.
    """
    num_partitions = shuffle_partitions(df)
    top_counts = (
        df.select(*columns)
        .sample(PROBE_FRACTION, seed=0)
        # A constant column gives the total sample size, which is the largest count.
        .withColumn("all_rows", F.lit(""))
        .unpivot([], ["all_rows", *columns], "column", "key")
        .groupBy("column", "key")
        .agg(F.count("*").alias("rows"))
        .filter(f"rows >= {HOT_KEY_ROWS * PROBE_FRACTION}")
        .orderBy(F.desc("rows"))
        .take(1 + num_partitions * len(columns))
    )
    hot_counts = [
        row for row in top_counts if row.rows * num_partitions > top_counts[0].rows
    ]
    return {
        column: HotKeys(
            column, tuple(row.key for row in hot_counts if row.column == column)
        )
        for column in columns
    }
