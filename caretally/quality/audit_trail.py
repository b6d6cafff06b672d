"""Row-level lineage from each activity to its reported figures or its exclusion reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, ACTIVITY_DATE, CENTRE, DATE, ROW_SEQ
from caretally.functions.cases import case_when
from caretally.operators.joins import join_null_safe, union_all
from caretally.statistics import contact_counts
from caretally.statistics.contact_counts import PREFERENCE, UNIT
from caretally.statistics.rules import AMOUNT, RULE, applies, select_by_rule
from caretally.tables import contacts
from caretally.tables.report_tables import ReportTables

STATISTIC_NAME = "statistic_name"
OUTCOME = "outcome"


def trace_activities(tables: ReportTables) -> DataFrame:
    """Return one row per activity and matching centre-level statistic, or one row if none match.

    When a statistic deduplicates rows, one is marked ``counted`` and the rest ``superseded``,
    so the contributions sum to each reported value.
    """
    options, centres = tables.options, tables.centres
    additive_rules = {
        "meals_delivered": contact_counts.meals_delivered(),
        "provider_interactions": contact_counts.provider_interactions(),
        "support_service_visits": contact_counts.support_service_visits(),
        "unidentified_interactions": contact_counts.unidentified_interactions(options),
        "hours_of_care": contact_counts.hours_of_care(),
        "group_attendance": contact_counts.group_attendance(options),
        "assessment_outcomes": contact_counts.assessment_outcomes(),
    }
    session_rules = {
        "provider_group_interactions": contact_counts.provider_group_interactions(),
        "group_sessions": contact_counts.group_sessions(),
    }
    dedup_rules = session_rules | {
        "mental_health_visits": contact_counts.mental_health_visits(),
        "attendance_days": contact_counts.attendance_days(),
    }
    countable = contacts.filter_countable_contacts(tables.contacts, options)
    additive_rows = contact_counts.book_contacts(
        countable, list(additive_rules.values()), centres
    )
    candidates = contact_counts.book_candidates(
        countable, list(dedup_rules.values()), centres
    )
    # Rows in a session are interchangeable, so keep the first regardless of contact mode.
    mode_priority = F.when(F.col(RULE) < len(session_rules), 0).otherwise(
        F.col(PREFERENCE)["mode"]
    )
    dedup_keys = [DATE, CENTRE, RULE, UNIT]
    counted_ids = candidates.groupBy(*dedup_keys).agg(
        F.min_by(ROW_SEQ, F.struct(mode_priority, ROW_SEQ)).alias("kept")
    )
    rule_matches = [
        applies(rule, centres) for rule in (additive_rules | dedup_rules).values()
    ]
    return union_all(
        [
            _build_audit_entries(
                additive_rows.withColumn("kept", F.col(ROW_SEQ)), list(additive_rules)
            ),
            _build_audit_entries(
                join_null_safe(candidates, counted_ids, dedup_keys, "left"),
                list(dedup_rules),
            ),
            _explain_unmatched_activities(tables, F.greatest(*rule_matches)),
        ]
    )


def _build_audit_entries(df: DataFrame, statistic_names: list[str]) -> DataFrame:
    is_counted = F.col("kept") == F.col(ROW_SEQ)
    return df.select(
        ROW_SEQ,
        select_by_rule(map(F.lit, statistic_names)).alias(STATISTIC_NAME),
        DATE,
        CENTRE,
        F.when(is_counted, "counted").otherwise("superseded").alias(OUTCOME),
        F.when(is_counted, F.col(ACCOUNT)).alias(ACCOUNT),
        F.when(is_counted, F.coalesce(AMOUNT, F.lit(0.0))).alias("contribution"),
        F.when(~is_counted, F.col("kept")).alias("superseded_by"),
    )


def _explain_unmatched_activities(
    tables: ReportTables, matches_any_rule: Column
) -> DataFrame:
    """Return activities that no statistic counts, each with the first check it fails."""
    checks = {
        "not_completed": contacts.is_completed(),
        "not_reportable": contacts.is_reported_contact(),
        "too_short": contacts.is_countable(tables.options),
        "no_statistic": matches_any_rule,
    }
    exclusion_reason = case_when(
        (~condition.eqNullSafe(True), name) for name, condition in checks.items()
    )
    return (
        contacts.with_adjusted_durations(tables.activities)
        .select(
            ROW_SEQ,
            F.col(ACTIVITY_DATE).alias(DATE),
            CENTRE,
            exclusion_reason.alias(OUTCOME),
        )
        .filter(F.isnotnull(OUTCOME))
    )
