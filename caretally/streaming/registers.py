"""Streaming aggregations. Each keeps fixed-size state per key and is independent of arrival order.

There are no watermarks, because late-arriving rows must still be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    ACTIVITY_DATE,
    ACTIVITY_TYPE,
    CENTRE,
    DATE,
    DAYS,
    FISCAL_YEAR,
    MINUTES,
    MONTH,
    PARTICIPANT,
    ROW_SEQ,
    SESSION,
    STAFF,
    UNITS,
    VALUE,
)
from caretally.functions.aggregates import total
from caretally.functions.periods import (
    fiscal_year,
    fiscal_year_start,
    months_left_in_fiscal_year,
)
from caretally.operators import day_sets
from caretally.operators.joins import union_all
from caretally.statistics import contact_counts
from caretally.statistics.rules import AMOUNT
from caretally.tables.contacts import filter_countable_contacts, is_group, is_registered
from caretally.tables.history import ACTIVE
from caretally.tables.report_tables import ReportTables

COUNT_KEYS = (DATE, CENTRE, ACCOUNT)
ATTENDANCE_KEYS = (DATE, CENTRE, PARTICIPANT)
SESSION_KEYS = (DATE, CENTRE, SESSION)
SERVED_KEYS = (FISCAL_YEAR, CENTRE, PARTICIPANT)

# Salting spreads duplicates of one attendance across tasks before the final deduplication.
ATTENDANCE_SALT_BUCKETS = 256


def activity_counts(contacts: DataFrame, tables: ReportTables) -> DataFrame:
    """Sum the additive contact statistics by date, centre and account."""
    entries = contact_counts.book_contacts(
        filter_countable_contacts(contacts, tables.options),
        contact_counts.get_additive_rules(tables.options),
        tables.centres,
    )
    return entries.groupBy(*COUNT_KEYS).agg(total(AMOUNT).alias(VALUE))


def attendance_days(contacts: DataFrame, tables: ReportTables) -> DataFrame:
    """Return the top-ranked contact and the candidate count per person, centre and day."""
    candidates = contact_counts.book_candidates(
        filter_countable_contacts(contacts, tables.options),
        [contact_counts.attendance_days()],
        tables.centres,
    )
    best_contact = F.min_by(
        F.struct(ROW_SEQ, ACTIVITY_TYPE, ACCOUNT), contact_counts.PREFERENCE
    )
    return (
        candidates.groupBy(*ATTENDANCE_KEYS)
        .agg(best_contact.alias("best"), F.count("*").alias("contacts"))
        .select(*ATTENDANCE_KEYS, "best.*", "contacts")
    )


def group_sessions(contacts: DataFrame, tables: ReportTables) -> DataFrame:
    """Aggregate attendances, distinct people, max duration and max staff per group session.

    Session state holds no set of participants: each adds 1 on their first occurrence in a session.
    Streaming deduplication has no map-side combine, so a salted pass reduces duplicates first.
    """
    attendances = filter_countable_contacts(contacts, tables.options).filter(is_group())
    attendances = attendances.withColumnRenamed(ACTIVITY_DATE, DATE)
    registered = is_registered()
    distinct_attendees = (
        attendances.filter(registered)
        .select(
            *SESSION_KEYS,
            PARTICIPANT,
            (F.hash(ROW_SEQ) % ATTENDANCE_SALT_BUCKETS).alias("salt"),
        )
        .dropDuplicates()
        .dropDuplicates([*SESSION_KEYS, PARTICIPANT])
        .select(*SESSION_KEYS, F.lit(True).alias("newcomer"))
    )
    return (
        union_all([attendances, distinct_attendees])
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count_if(registered).alias("registered_attendances"),
            F.count("newcomer").alias("individuals"),
            total(F.when(~registered, F.col(UNITS))).alias("unregistered_attendances"),
            F.max(MINUTES).alias("longest_duration"),
            F.max(STAFF).alias("most_workers"),
        )
    )


def get_visit_days_by_year(contacts: DataFrame, tables: ReportTables) -> DataFrame:
    """Return the visit days per person, centre and fiscal year, from the census start onward."""
    in_census = F.col(ACTIVITY_DATE) >= tables.options.census_start
    visit_days = day_sets.from_dates(
        contacts.filter(is_registered() & in_census), ACTIVITY_DATE
    )
    return _group_day_sets_by_year(visit_days, "visited")


def get_enrolled_days_by_year(tables: ReportTables) -> DataFrame:
    """Return the enrolled days per person, centre and fiscal year."""
    enrolled_days = tables.census_days(ACTIVE).filter(tables.centres.reporting("455"))
    return _group_day_sets_by_year(enrolled_days, "enrolled")


def individuals_served(visit_days: DataFrame, enrolled_days: DataFrame) -> DataFrame:
    """Return the first date, last date and count of days a person was both visited and enrolled.

    Both sides are aggregated to one row per key before the join, which avoids data skew.
    """
    served_masks = F.zip_with(
        "visited", "enrolled", lambda left, right: left.bitwiseAND(right)
    )
    return (
        visit_days.join(enrolled_days, list(SERVED_KEYS))
        .select(*SERVED_KEYS, F.posexplode(served_masks).alias("later", DAYS))
        .filter(f"{DAYS} != 0")
        .withColumn(MONTH, F.add_months(fiscal_year_start(FISCAL_YEAR), "later"))
        .groupBy(*SERVED_KEYS)
        .agg(
            F.min(day_sets.earliest_date()).alias("first_date"),
            F.max(day_sets.latest_date()).alias("last_date"),
            F.sum(F.bit_count(DAYS)).alias("served_days"),
        )
    )


def _group_day_sets_by_year(day_sets_df: DataFrame, output_col: str) -> DataFrame:
    """Return one row per person, centre and fiscal year, with an array of 12 monthly day sets."""
    monthly_aggs_sql = ", ".join(
        f"bit_or({DAYS}) FILTER (WHERE to_go = {n})" for n in reversed(range(12))
    )
    return (
        day_sets_df.withColumn(FISCAL_YEAR, fiscal_year(MONTH))
        .withColumn("to_go", months_left_in_fiscal_year(MONTH))
        .groupBy(*SERVED_KEYS)
        .agg(F.expr(f"array({monthly_aggs_sql})").alias(output_col))
    )
