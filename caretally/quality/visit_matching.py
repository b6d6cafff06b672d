"""Reconcile visits against their enrollments and entry timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    CENTRE,
    ENROLLMENT,
    ENTERED_AT,
    PARTICIPANT,
    QUARTER_END,
    ROW_SEQ,
    SERVICE,
    STATUS_END,
    STATUS_START,
)
from caretally.functions.periods import quarter_end, utc_date
from caretally.operators.as_of import with_nearest_events
from caretally.operators.hot_keys import find_hot_keys
from caretally.tables.contacts import filter_countable_contacts
from caretally.tables.history import ACTIVE
from caretally.tables.report_tables import ReportTables


def visits_outside_enrollment(tables: ReportTables) -> DataFrame:
    """Return dated visits not covered by an active spell in the same centre.

    Each row includes the previous spell's end and the next spell's start. A spell always covers
    its start date; otherwise its end date is exclusive.
    """
    join_keys = [PARTICIPANT, CENTRE]
    visits = tables.visits.filter(F.isnotnull(ACTIVITY_DATE)).select(
        ROW_SEQ, *join_keys, ACTIVITY_DATE
    )
    spell_starts = (
        _dated_active_spells(tables)
        .groupBy(*join_keys, F.col(STATUS_START).alias(ACTIVITY_DATE))
        .agg(F.max(STATUS_END).alias("reach"))
        .withColumn(
            "reach",
            F.max("reach").over(Window.partitionBy(*join_keys).orderBy(ACTIVITY_DATE)),
        )
    )
    hot_keys = find_hot_keys(visits, PARTICIPANT)[PARTICIPANT]
    visit_date = F.col(ACTIVITY_DATE)
    previous = F.col("previous")
    return (
        with_nearest_events(visits, spell_starts, join_keys, ACTIVITY_DATE, hot_keys)
        .filter(
            previous.isNull()
            | ((previous[ACTIVITY_DATE] < visit_date) & (previous.reach <= visit_date))
        )
        .select(
            *visits.columns,
            previous.reach.alias("previous_end"),
            F.col("next")[ACTIVITY_DATE].alias("next_start"),
        )
    )


def first_visit_after_admission(tables: ReportTables) -> DataFrame:
    """Return each admitted enrollment's first visit in its service while active, if any."""
    join_keys = [PARTICIPANT, CENTRE, SERVICE]
    spell_order = F.struct(STATUS_START, ROW_SEQ)
    admissions = (
        _dated_active_spells(tables)
        .groupBy(ENROLLMENT)
        .agg(
            *(F.min_by(key, spell_order).alias(key) for key in join_keys),
            F.min(STATUS_START).alias("admission_date"),
            F.max(STATUS_END).alias("last_end"),
        )
        .withColumn(ACTIVITY_DATE, F.date_sub("admission_date", 1))
    )
    visit_days = (
        tables.visits.filter(F.isnotnull(ACTIVITY_DATE))
        .groupBy(*join_keys, ACTIVITY_DATE)
        .agg(F.min(ROW_SEQ).alias(ROW_SEQ))
    )
    hot_keys = tables.hot_keys[PARTICIPANT]
    first_visit = F.when(
        F.col("next")[ACTIVITY_DATE] <= F.col("last_end"), F.col("next")
    )
    return with_nearest_events(
        admissions, visit_days, join_keys, ACTIVITY_DATE, hot_keys
    ).select(
        ENROLLMENT,
        *join_keys,
        "admission_date",
        first_visit[ACTIVITY_DATE].alias("first_visit_date"),
        first_visit[ROW_SEQ].alias("first_visit_row_seq"),
        F.datediff(first_visit[ACTIVITY_DATE], "admission_date").alias(
            "days_to_first_visit"
        ),
    )


def late_entry_restatement(tables: ReportTables) -> DataFrame:
    """Count visits and individuals per quarter and centre, as of quarter end and as of now."""
    participant_visit_counts = (
        filter_countable_contacts(tables.visits, tables.options)
        .filter(F.col(ACTIVITY_DATE) <= tables.options.report_date)
        .withColumn(QUARTER_END, quarter_end(ACTIVITY_DATE))
        .groupBy(QUARTER_END, CENTRE, PARTICIPANT)
        .agg(
            F.count_if(utc_date(ENTERED_AT) <= F.col(QUARTER_END)).alias("at_close"),
            F.count("*").alias("now"),
        )
    )
    return participant_visit_counts.groupBy(QUARTER_END, CENTRE).agg(
        F.sum("at_close").alias("visits_at_close"),
        F.sum("now").alias("visits_now"),
        F.count_if(F.col("at_close") > 0).alias("individuals_at_close"),
        F.count("*").alias("individuals_now"),
    )


def _dated_active_spells(tables: ReportTables) -> DataFrame:
    return tables.spells_in(ACTIVE).filter(F.isnotnull(STATUS_START))
