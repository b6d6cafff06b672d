"""The census: each person's status on each day from the census start to the report date.

``daily_census`` expands it to one row per spell and day, for analysts. The statistics read the
same data as day sets, built from spells by ``build_monthly_census`` or from a stored daily census
by ``aggregate_to_day_sets``.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    AGE_CODE,
    BIRTH_DATE,
    CENTRE,
    DATE,
    DAYS,
    ENROLLMENT,
    LANGUAGE,
    MONTH,
    NEED,
    PARTICIPANT,
    ROW_SEQ,
    SERVICE,
    STATUS,
    STATUS_END,
    STATUS_START,
    WORKER,
)
from caretally.functions import ages
from caretally.operators import day_sets
from caretally.operators.hot_keys import HotKeys
from caretally.operators.partitioning import repartition_isolating
from caretally.options import ReportOptions
from caretally.tables.history import ACTIVE, INACTIVE
from caretally.tables.people import (
    AGE,
    AGE_SORT,
    FRENCH,
    SPEAKS_FRENCH,
    join_participants,
)

log = logging.getLogger(__name__)

FIRST_DAY = "first_day"
LAST_DAY = "last_day"
DAYS_IN_STATUS = "service_status_duration"
HAS_MULTIPLE_FILES = "has_several_files"

SPELL_COLUMNS = (
    PARTICIPANT,
    ENROLLMENT,
    "service_id",
    SERVICE,
    CENTRE,
    STATUS,
    STATUS_START,
    WORKER,
)
CENSUS_COLUMNS = (
    *SPELL_COLUMNS,
    DATE,
    DAYS_IN_STATUS,
    AGE,
    AGE_CODE,
    AGE_SORT,
    NEED,
    LANGUAGE,
)


def get_census_spells(history: DataFrame, options: ReportOptions) -> DataFrame:
    """Return the spells in the census, with their ``first_day`` and ``last_day`` within it.

    A waiting spell includes its end date. An active spell excludes the discharge date.
    Every spell covers at least one day.
    """
    first_day = F.greatest(STATUS_START, F.lit(options.census_start))
    end_offset_days = (F.col(STATUS) == ACTIVE).cast("int")
    last_day = F.date_sub(F.least(STATUS_END, F.lit(options.open_end)), end_offset_days)
    return history.filter(
        _is_census_candidate(options) & F.isnotnull(STATUS_START)
    ).withColumns({FIRST_DAY: first_day, LAST_DAY: F.greatest(first_day, last_day)})


def log_undated_spells(history: DataFrame, options: ReportOptions) -> int:
    """Log and return the number of spells excluded from the census for a null start date."""
    skipped_count = history.filter(
        _is_census_candidate(options) & F.isnull(STATUS_START)
    ).count()
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(level, "The census skips %d spells that have no start date", skipped_count)
    return skipped_count


def build_monthly_census(spells: DataFrame) -> DataFrame:
    """Return one row per census spell and month, with the spell's day set for that month."""
    return day_sets.from_ranges(spells, FIRST_DAY, LAST_DAY)


def aggregate_to_day_sets(census: DataFrame) -> DataFrame:
    """Aggregate a daily census into day sets, preserving its stored age band, need and language.

    A spell's rows for one month are contiguous in the files, so partial aggregation combines
    them before the shuffle.
    """
    day_sets_df = day_sets.from_dates(census, DATE).withColumn(
        SPEAKS_FRENCH, F.col(LANGUAGE) == FRENCH
    )
    spell_keys = [PARTICIPANT, CENTRE, SERVICE, WORKER, STATUS, STATUS_START]
    return day_sets.union_by_key(
        day_sets_df, [*spell_keys, AGE_CODE, NEED, SPEAKS_FRENCH]
    )


def get_age_source_column(day_sets_df: DataFrame) -> str:
    """Return the name of the stored age band column if present, else the birth date column."""
    return AGE_CODE if AGE_CODE in day_sets_df.columns else BIRTH_DATE


def with_age_band(day_sets_df: DataFrame) -> DataFrame:
    """Add the age band to day sets, deriving it from the birth date unless already present."""
    return (
        day_sets_df
        if get_age_source_column(day_sets_df) == AGE_CODE
        else split_at_birthday(day_sets_df)
    )


def days_after_start() -> Column:
    """Return the set of days in the row's month that fall after the spell's start date."""
    return day_sets.days_from(F.date_add(STATUS_START, 1))


def split_at_birthday(day_sets_df: DataFrame) -> DataFrame:
    """Add age and age band to day sets, splitting a set that spans a birthday into two rows."""
    # Outside the birthday month, the resulting mask covers either none or all of the days.
    days_before_birthday = ages.birthday_mmdd(BIRTH_DATE) - (F.month(MONTH) * 100 + 1)
    pre_birthday_mask = F.col(DAYS).bitwiseAND(
        day_sets.first_n_days(days_before_birthday)
    )
    age_after_birthday = F.year(MONTH) - F.year(BIRTH_DATE)
    return (
        day_sets_df.withColumns(
            {
                "younger": pre_birthday_mask,
                "whole": F.col(DAYS),
                "age_reached": age_after_birthday,
            }
        )
        .selectExpr(
            f"* EXCEPT ({DAYS}, younger, whole, age_reached)",
            f"stack(2, younger, age_reached - 1, whole ^ younger, age_reached) AS ({DAYS}, {AGE})",
        )
        .filter(f"{DAYS} != 0")
        .withColumn(AGE_CODE, ages.age_band(F.col(AGE)))
    )


def join_client_files(
    spells: DataFrame, participants: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each census spell to every client file of its participant, adding need and language."""
    has_multiple_files = (F.count("*") > 1).alias(HAS_MULTIPLE_FILES)
    client_files = join_participants(
        participants.drop(BIRTH_DATE), participants, hot_keys, has_multiple_files
    )
    return hot_keys.join(spells, client_files.drop(ROW_SEQ), "inner").select(
        ROW_SEQ,
        *SPELL_COLUMNS,
        FIRST_DAY,
        LAST_DAY,
        BIRTH_DATE,
        NEED,
        LANGUAGE,
        HAS_MULTIPLE_FILES,
    )


def daily_census(spells: DataFrame) -> DataFrame:
    """Expand each row from ``join_client_files`` into one row per day.

    People with multiple client files are isolated in separate partitions, and therefore separate
    part files. Merging their client files later then avoids rewriting anyone else's rows.
    """
    repartitioned_spells = repartition_isolating(
        spells, F.col(HAS_MULTIPLE_FILES), ROW_SEQ
    )
    return expand_to_days(repartitioned_spells).select(*CENSUS_COLUMNS)


def expand_to_days(spells: DataFrame, **monthly_cols: Column) -> DataFrame:
    """Explode rows from ``join_client_files`` into daily rows, adding days in status and age.

    Ages and any extra ``monthly_cols`` are computed once per month. The daily rows are never
    shuffled, so repartition the spells before calling this.
    """
    monthly_df = split_at_birthday(build_monthly_census(spells))
    enriched_df = monthly_df.withColumns(
        {AGE_SORT: ages.sort_band(F.col(AGE)), **monthly_cols}
    )
    days_in_status = F.datediff(DATE, STATUS_START).cast("double")
    return day_sets.explode_to_dates(enriched_df).withColumn(
        DAYS_IN_STATUS, days_in_status
    )


def _is_census_candidate(options: ReportOptions) -> Column:
    return (F.col(STATUS) != INACTIVE) & (
        F.col(STATUS_END) >= F.lit(options.census_start)
    )
