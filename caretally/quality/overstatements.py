"""Detect items that the report counts but the funder's written definitions exclude.

Each rule lists every item behind one centre-level statistic, with the ``amount`` it contributes and
whether it is ``flagged``. Items are assigned to accounts by the statistic's own logic, so they sum
to the reported value. The report itself is not modified.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    ACTIVITY_DATE,
    CENTRE,
    DATE,
    PARTICIPANT,
    ROW_SEQ,
    SESSION,
    STATUS_END,
    STATUS_START,
    UNITS,
    VALUE,
)
from caretally.functions.aggregates import total
from caretally.operators.grains import BY_CENTRE
from caretally.operators.joins import join_null_safe, union_all
from caretally.statistics import contact_counts, episode_counts
from caretally.statistics.rules import AMOUNT, RULE, Rule
from caretally.tables.contacts import filter_countable_contacts, is_registered
from caretally.tables.history import ACTIVE
from caretally.tables.report_tables import ReportTables

FLAGGED = "flagged"
CASES = "cases"
FIGURE_KEYS = (RULE, DATE, CENTRE, ACCOUNT)

MIN_GROUP_SIZE = 2


def find_review_items(tables: ReportTables) -> DataFrame:
    """Return the review items for all five rules, each with its participant or group ID.

    Each row is one case, except that a participant's same-day file closures share a row.
    """
    rules = [
        _find_waits_without_service,
        _find_pending_assessments,
        _find_single_person_groups,
        _find_duplicate_assessments,
        _find_files_closed_while_active,
    ]
    return union_all(rule(tables) for rule in rules)


def summarize_overstatements(items: DataFrame) -> DataFrame:
    """Return each reported value that has flagged items, with their case count and excess."""
    is_flagged = F.col(FLAGGED)
    return (
        items.groupBy(*FIGURE_KEYS)
        .agg(
            total(AMOUNT).alias(VALUE),
            F.sum(F.when(is_flagged, F.col(CASES))).alias(CASES),
            total(F.when(is_flagged, F.col(AMOUNT))).alias("excess"),
        )
        .filter(F.col(CASES) > 0)
    )


def _find_waits_without_service(tables: ReportTables) -> DataFrame:
    """Flag waits with no visit on or after their end. Days waited count once service begins."""
    rule = episode_counts.days_waited_for_service_rule()
    waits = episode_counts.book_episodes(tables, rule, grains=[BY_CENTRE])
    last_visits = (
        tables.visits.filter(F.col(ACTIVITY_DATE) <= tables.options.report_date)
        .groupBy(PARTICIPANT, CENTRE)
        .agg(F.max(ACTIVITY_DATE).alias("last_visit"))
    )
    waits = join_null_safe(waits, last_visits, [PARTICIPANT, CENTRE], "left")
    no_visit_after_wait = F.isnull("last_visit") | (F.col("last_visit") < F.col(DATE))
    return _to_review_items(
        waits, "service_not_begun", no_visit_after_wait, PARTICIPANT
    )


def _find_pending_assessments(tables: ReportTables) -> DataFrame:
    """Flag waits still open on the report date. Days waited count once the assessment occurs."""
    rule = episode_counts.days_waited_for_assessment()
    waits = episode_counts.book_episodes(tables, rule, grains=[BY_CENTRE])
    is_open = F.col(DATE) > tables.options.report_date
    return _to_review_items(waits, "assessment_pending", is_open, PARTICIPANT)


def _find_single_person_groups(tables: ReportTables) -> DataFrame:
    """Flag group sessions with fewer than two attendees, whether registered or not."""
    registered = is_registered()
    registered_count = F.count_distinct(F.when(registered, F.col(PARTICIPANT)))
    attendee_count = registered_count + total(F.when(~registered, F.col(UNITS)))
    sessions = (
        _book_contacts_for_rule(tables, contact_counts.group_sessions())
        .groupBy(DATE, CENTRE, SESSION)
        # collect_set is bounded because this statistic has only six accounts.
        .agg(attendee_count.alias("present"), F.collect_set(ACCOUNT).alias(ACCOUNT))
        .withColumn(ACCOUNT, F.explode(ACCOUNT))
        .withColumn(AMOUNT, F.lit(1))
    )
    return _to_review_items(
        sessions, "group_of_one", F.col("present") < MIN_GROUP_SIZE, SESSION
    )


def _find_duplicate_assessments(tables: ReportTables) -> DataFrame:
    """Flag all but the first assessment per participant and day, across all services."""
    assessments = _book_contacts_for_rule(tables, contact_counts.assessment_outcomes())
    first_assessments = assessments.groupBy(PARTICIPANT, DATE).agg(
        F.min(ROW_SEQ).alias("first")
    )
    is_duplicate = F.isnotnull(DATE) & (F.col(ROW_SEQ) > F.col("first"))
    joined_df = join_null_safe(
        assessments, first_assessments, [PARTICIPANT, DATE], "left"
    )
    return _to_review_items(
        joined_df, "repeated_assessment", is_duplicate, PARTICIPANT, ROW_SEQ
    )


def _find_files_closed_while_active(tables: ReportTables) -> DataFrame:
    """Flag file closures dated while the participant still has an active service.

    Closures and admissions are pre-aggregated by day, so the number of calendar days bounds the
    size of each window partition.
    """
    admissions = (
        tables.spells_in(ACTIVE)
        .dropna(subset=[PARTICIPANT, STATUS_START])
        .groupBy(PARTICIPANT, F.col(STATUS_START).alias(DATE))
        .agg(F.max(STATUS_END).alias(STATUS_END))
    )
    window = Window.partitionBy(PARTICIPANT).orderBy(F.unix_date(DATE))
    active_until = F.max(STATUS_END).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    closures = (
        union_all([episode_counts.book_closed_files(tables), admissions])
        .withColumns({"active_until": active_until, CASES: F.col(AMOUNT)})
        .filter(F.isnotnull(AMOUNT))
    )
    return _to_review_items(
        closures,
        "closed_while_active",
        F.col("active_until") > F.col(DATE),
        PARTICIPANT,
    )


def _book_contacts_for_rule(tables: ReportTables, rule: Rule) -> DataFrame:
    contacts = filter_countable_contacts(tables.contacts, tables.options)
    return contact_counts.book_contacts(contacts, [rule], tables.centres)


def _to_review_items(
    df: DataFrame, rule_name: str, is_flagged: Column, *id_cols: str
) -> DataFrame:
    return df.withColumn(RULE, F.lit(rule_name)).select(
        *FIGURE_KEYS,
        (F.col(CASES) if CASES in df.columns else F.lit(1)).cast("bigint").alias(CASES),
        F.col(AMOUNT).cast("double"),
        is_flagged.eqNullSafe(True).alias(FLAGGED),
        *id_cols,
    )
