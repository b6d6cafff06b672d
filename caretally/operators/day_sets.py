"""Sets of days, stored as one bitmask row per month.

``month`` is the first day of the month, and bit *n* of ``days`` represents the date *n* days later.
Union and intersection become bitwise aggregates. These are partially aggregated before the shuffle,
however many rows one person has, and shuffle up to 31 times fewer rows than one row per day would.
A null date is encoded as the first day of a null month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import DATE, DAYS, MONTH
from caretally.operators.joins import union_all

MAX_DAYS_IN_MONTH = 31
OTHER_DAYS = "other_days"


def first_n_days(count: Column) -> Column:
    """Return a bitmask of a month's first ``count`` days, with ``count`` clamped to 0-31."""
    num_bits = F.least(F.greatest(count, F.lit(0)), F.lit(MAX_DAYS_IN_MONTH))
    return F.call_function("shiftleft", F.expr("1L"), num_bits) - 1


def days_through(end_date: Column | str) -> Column:
    """Return a bitmask of the days in the row's month up to and including ``end_date``."""
    return first_n_days(F.datediff(end_date, MONTH) + 1)


def days_from(start_date: Column | str) -> Column:
    """Return a mask of the month's days from ``start_date`` on, to be ANDed with another mask."""
    return F.bitwise_not(first_n_days(F.datediff(start_date, MONTH)))


def only_earliest_day() -> Column:
    """Return the row's bitmask with only its earliest day (lowest set bit) kept."""
    return F.expr(f"{DAYS} & -{DAYS}")


def earliest_date() -> Column:
    """Return the earliest date in the row's bitmask."""
    return F.date_add(MONTH, F.bit_count(only_earliest_day() - 1))


def latest_date() -> Column:
    """Return the latest date in the row's bitmask."""
    return F.date_add(MONTH, F.length(F.bin(DAYS)) - 1)


def daily_counts(mask_col: str = DAYS) -> Column:
    """Aggregate one month's rows into an array counting the bitmasks that contain each day."""
    sums = ", ".join(
        f"sum(getbit({mask_col}, {offset}))" for offset in range(MAX_DAYS_IN_MONTH)
    )
    return F.expr(f"array({sums})")


def from_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Encode each row's ``date_col`` as a month and a single-day bitmask."""
    day_mask = F.expr(f"shiftleft(1L, coalesce(dayofmonth({date_col}), 1) - 1)")
    return df.withColumns({MONTH: F.trunc(date_col, "month"), DAYS: day_mask})


def from_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each inclusive date range into one row per month, with a mask of the days covered."""
    first_month = F.trunc(start_col, "month")
    max_month_offset = F.months_between(F.trunc(end_col, "month"), first_month).cast(
        "int"
    )
    range_mask = days_from(start_col).bitwiseAND(
        days_through(F.least(end_col, F.last_day(MONTH)))
    )
    return (
        df.withColumn(MONTH, F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn(MONTH, F.add_months(first_month, MONTH))
        .withColumn(DAYS, range_mask)
    )


def restrict_days(df: DataFrame, mask: Column) -> DataFrame:
    """Intersect each day set with ``mask`` and drop the rows that become empty."""
    return df.withColumn(DAYS, F.col(DAYS).bitwiseAND(mask)).filter(f"{DAYS} != 0")


def between(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep the days from ``start_date`` through ``end_date``. Null dates are dropped."""
    return restrict_days(
        df, days_from(F.lit(start_date)).bitwiseAND(days_through(F.lit(end_date)))
    )


def union_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of the day sets for each key and month."""
    return df.groupBy(*keys, MONTH).agg(F.bit_or(DAYS).alias(DAYS))


def align_by_key(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and month, with each side's union in ``days`` and ``other_days``.

    Uses one shuffle and no join. A side with no matching rows gets the empty set. ``extra_cols``
    lists columns of ``df`` to keep, which must be functionally dependent on the keys.
    """
    combined_df = union_all(
        [
            df.select(*keys, MONTH, DAYS, *extra_cols),
            other_df.select(*keys, MONTH, F.col(DAYS).alias(OTHER_DAYS)),
        ]
    )
    return combined_df.groupBy(*keys, MONTH).agg(
        *(
            F.coalesce(F.bit_or(name), F.lit(0)).alias(name)
            for name in (DAYS, OTHER_DAYS)
        ),
        *(F.max(name).alias(name) for name in extra_cols),
    )


def intersect(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the intersection of both sides' day sets for each key and month."""
    return restrict_days(
        align_by_key(df, other_df, keys, extra_cols), F.col(OTHER_DAYS)
    ).drop(OTHER_DAYS)


def intersect_per_group(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Like ``intersect``, but also grouped by ``group_cols``, which exist only in ``df``.

    Rows are aggregated first, so the window processes only one row per group.
    """
    other_df = other_df.select(*keys, MONTH, F.col(DAYS).alias(OTHER_DAYS))
    combined_df = union_all([df.select(*keys, *group_cols, MONTH, DAYS), other_df])
    mask_aggs = (F.bit_or(name).alias(name) for name in (DAYS, OTHER_DAYS))
    aggregated_df = combined_df.groupBy(*keys, *group_cols, MONTH).agg(*mask_aggs)
    other_mask = F.bit_or(OTHER_DAYS).over(Window.partitionBy(*keys, MONTH))
    return restrict_days(aggregated_df, other_mask).drop(OTHER_DAYS)


def explode_to_dates(df: DataFrame) -> DataFrame:
    """Explode each day set into one row per ``date``, without a shuffle."""
    return (
        df.withColumn(
            "offset", F.expr(f"explode(sequence(0, {MAX_DAYS_IN_MONTH - 1}))")
        )
        .filter(f"getbit({DAYS}, offset) = 1")
        .withColumn(DATE, F.date_add(MONTH, "offset"))
        .drop(DAYS, "offset")
    )


def count_per_date(df: DataFrame, keys: Sequence[str], **mask_cols: str) -> DataFrame:
    """Count the day sets that contain each ``date``, per key. Dates in no set are omitted.

    ``mask_cols`` maps each output column to the bitmask column it counts. The bitmasks are not
    exploded: each row updates all of its month's counters at once.
    """
    return (
        df.groupBy(*keys, MONTH)
        .agg(
            *(
                daily_counts(mask_col).alias(name)
                for name, mask_col in mask_cols.items()
            )
        )
        .select(
            *keys,
            MONTH,
            F.posexplode(F.arrays_zip(*mask_cols)).alias("offset", "counts"),
        )
        .select(*keys, F.date_add(MONTH, "offset").alias(DATE), "counts.*")
        .filter(" OR ".join(f"{name} > 0" for name in mask_cols))
    )
