"""A backward and forward as-of join that avoids pairing every row with every event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.operators.hot_keys import HotKeys
from caretally.operators.joins import join_null_safe, union_all


def with_nearest_events(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the previous and next event with the same key to each row.

    ``previous`` is the latest event on or before the row's date and ``next`` the earliest after it.
    Each is a struct of the event's non-key columns, or null. Key matching is null-safe.

    Args:
        df: Rows with the join keys and a non-null ``date_col``.
        events_df: At most one row per key and non-null date, which bounds the events per key.
        keys: The join keys. Must include the ``hot_keys`` column.
        date_col: The name of the date column on both sides.
        hot_keys: Skewed keys whose rows must not be sorted in a single task.
    """
    event_cols = [name for name in events_df.columns if name not in keys]
    packed_df = events_df.select(*keys, date_col, F.struct(*event_cols).alias("event"))
    window = Window.partitionBy(*keys).orderBy(date_col, F.isnull("event"))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    nearest_cols = {
        "previous": F.last("event", ignorenulls=True).over(running_window),
        "next": F.expr("lead(event) IGNORE NULLS").over(window),
    }

    def match_rows(left_df: DataFrame, right_df: DataFrame = packed_df) -> DataFrame:
        return (
            union_all([left_df, right_df])
            .withColumns(nearest_cols)
            .filter("event IS NULL")
            .drop("event")
        )

    def match_distinct_dates(left_df: DataFrame) -> DataFrame:
        dates_df = match_rows(
            left_df.select(*keys, date_col).distinct(),
            packed_df.filter(hot_keys.is_hot()),
        )
        return join_null_safe(left_df, dates_df, [*keys, date_col], "left")

    return hot_keys.route(df, usual=match_rows, hot=match_distinct_dates)
