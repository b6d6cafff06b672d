"""Query entry points that build the derived tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    AGE_CODE,
    BIRTH_DATE,
    ENTERED_AT,
    MINUTES,
    PARTICIPANT,
    RECIPIENT,
    ROW_SEQ,
    STATUS_START,
)
from caretally.functions.accounts import duration_code, recipient_code
from caretally.functions.ages import whole_years
from caretally.operators.hot_keys import find_hot_keys
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.tables import census, episodes
from caretally.tables.contacts import filter_countable_contacts, is_registered
from caretally.tables.history import get_last_spells
from caretally.tables.people import (
    AGE,
    AGE_SORT,
    with_exact_age,
    join_participants,
    with_whole_year_age,
)
from caretally.tables.report_tables import ReportTables
from caretally.tables.service_list import get_centre_names


def clean_centre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each of the funder's raw centre names."""
    return get_centre_names(ReportTables(spark, data_dir).codes)


def service_history(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the spells of funded, admitted enrollments, each ending when the next status begins."""
    return ReportTables(spark, data_dir, options).history


def history_debug_tail(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the last 10,000 spells of the history, the subset processed in debug mode."""
    return get_last_spells(ReportTables(spark, data_dir, options).history)


def registered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed, reportable direct contacts with registered participants."""
    return ReportTables(spark, data_dir).visits.drop(ENTERED_AT)


def countable_visits(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return visits that pass the five-minute rule, with their recipient and duration codes."""
    return filter_countable_contacts(
        registered_visits(spark, data_dir), options
    ).withColumns(
        {RECIPIENT: recipient_code(), "duration_code": duration_code(F.col(MINUTES))}
    )


def unregistered_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed, funded contacts with unregistered participants."""
    return (
        ReportTables(spark, data_dir).contacts.filter(~is_registered()).drop(ENTERED_AT)
    )


def daily_census(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per spell, client file and day, with time in status and age on that day.

    Logs the number of spells skipped because they have no start date.
    """
    tables = ReportTables(spark, data_dir, options)
    census.log_undated_spells(tables.undated_history(), options)
    return tables.daily_census


def whole_year_ages(
    spark: SparkSession, data_dir: str, leap_day_rule: str = "feb28"
) -> DataFrame:
    """Return each activity with the participant's age, age bands and age under the 1 March rule."""
    tables = ReportTables(spark, data_dir)
    hot_participants = find_hot_keys(tables.activities, PARTICIPANT)[PARTICIPANT]
    activities = join_participants(
        tables.activities, tables.participants, hot_participants
    )
    return with_whole_year_age(activities, ACTIVITY_DATE, leap_day_rule).select(
        ROW_SEQ,
        PARTICIPANT,
        ACTIVITY_DATE,
        AGE,
        whole_years(BIRTH_DATE, ACTIVITY_DATE, "mar01").alias(f"{AGE}_mar01"),
        AGE_CODE,
        AGE_SORT,
    )


def fractional_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status row with the participant's age and exact-age band on its start date."""
    tables = ReportTables(spark, data_dir)
    changes = join_participants(
        tables.services, tables.participants, tables.hot_keys[PARTICIPANT]
    )
    changes_with_age = with_exact_age(changes, STATUS_START)
    return changes_with_age.select(ROW_SEQ, PARTICIPANT, STATUS_START, AGE, AGE_CODE)


def merged_episodes(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    with_lists: bool = True,
) -> DataFrame:
    """Merge each participant's overlapping active spells by service, centre and organization."""
    tables = ReportTables(spark, data_dir, options)
    return episodes.build_care_episodes(tables, with_lists=with_lists)


def discharge_episodes(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    with_lists: bool = True,
) -> DataFrame:
    """Return one discharge date and reason for each participant's overlapping closed enrollments."""
    tables = ReportTables(spark, data_dir, options)
    return episodes.build_discharge_episodes(tables, with_lists=with_lists)


def waiting_episodes(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    with_lists: bool = True,
) -> DataFrame:
    """Merge each participant's overlapping assessment or service waits and compute their duration."""
    tables = ReportTables(spark, data_dir, options)
    return episodes.build_waiting_episodes(tables, with_lists=with_lists)


def contact_episodes(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    idle_limit: int = episodes.IDLE_DAYS,
) -> DataFrame:
    """Derive episodes of care from visits alone, for providers without reliable enrollment data."""
    return episodes.build_contact_episodes(
        ReportTables(spark, data_dir, options), idle_limit
    )
