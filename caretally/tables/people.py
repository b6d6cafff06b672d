"""Participant attributes derived from the client files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import AGE_CODE, BIRTH_DATE, LANGUAGE, NEED, PARTICIPANT, ROW_SEQ
from caretally.functions import ages
from caretally.functions.aggregates import min_or_null
from caretally.operators.hot_keys import HotKeys

FRENCH = "French"
SPEAKS_FRENCH = "speaks_french"
AGE = "participant_age"
AGE_SORT = "participant_age_group_sort"


def join_participants(
    df: DataFrame,
    participants: DataFrame,
    hot_participants: HotKeys,
    *extra_aggregates: Column
) -> DataFrame:
    """Add birth date and ``speaks_french``, dropping rows that have no matching client file.

    If several files share an ID, the birth date comes from the first and ``speaks_french`` is true
    if any lists French. ``extra_aggregates`` are also computed over each participant's files.
    """
    attributes = participants.groupBy(PARTICIPANT).agg(
        F.min_by(BIRTH_DATE, ROW_SEQ).alias(BIRTH_DATE),
        F.bool_or(F.col(LANGUAGE) == FRENCH).alias(SPEAKS_FRENCH),
        *extra_aggregates,
    )
    attributes = attributes.withColumn("file_id", F.col(PARTICIPANT))
    # A left join lets Spark broadcast only the participant side, even if it underestimates df's size.
    joined = hot_participants.join(
        df.filter(F.isnotnull(PARTICIPANT)), attributes, "left"
    )
    return joined.filter(F.col("file_id").eqNullSafe(F.col(PARTICIPANT))).drop(
        "file_id"
    )


def compute_client_file_checksums(participants: DataFrame) -> DataFrame:
    """Compute a per-participant ``checksum`` of the client file fields used by the census."""
    attribute_hash = F.xxhash64(F.to_json(F.struct(NEED, LANGUAGE))).cast(
        "decimal(20, 0)"
    )
    checksum = F.xxhash64(F.min_by(BIRTH_DATE, ROW_SEQ), F.sum(attribute_hash))
    return participants.groupBy(PARTICIPANT).agg(checksum.alias("checksum"))


def with_whole_year_age(
    df: DataFrame, date_col: str, leap_day_rule: str = "feb28"
) -> DataFrame:
    """Add the age in whole years as of ``date_col``, with its funder age band and sort band."""
    age = F.col(AGE)
    return df.withColumn(
        AGE, ages.whole_years(BIRTH_DATE, date_col, leap_day_rule)
    ).withColumns({AGE_CODE: ages.age_band(age), AGE_SORT: ages.sort_band(age)})


def with_exact_age(df: DataFrame, date_col: str) -> DataFrame:
    """Add the age as of ``date_col`` and the funder age band based on the exact fractional age."""
    dates = F.col(BIRTH_DATE), F.col(date_col)
    return df.withColumns(
        {AGE: ages.birthdays_passed(*dates), AGE_CODE: ages.exact_age_band(*dates)}
    )


def oldest_band_in_quarter(keys: Sequence[str], date_col: str) -> Column:
    """Return the oldest age band per key and quarter number (1 to 4), ignoring the year.

    This prevents a participant who changes band within a quarter from counting under two accounts.
    Aggregate to days or months first to bound the size of each window partition.
    """
    return min_or_null(AGE_CODE, Window.partitionBy(*keys, F.quarter(date_col)))
