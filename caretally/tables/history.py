"""Build the service history: spells that run from one status change to the next."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    AGE_CODE,
    CENTRE,
    DECISION_DATE,
    ENROLLMENT,
    FIRST_CONTACT,
    PARTICIPANT,
    REASON,
    ROW_SEQ,
    SERVICE,
    STATUS,
    STATUS_END,
    STATUS_START,
    WORKER,
)
from caretally.functions.cases import map_by_value
from caretally.operators.hot_keys import HotKeys
from caretally.operators.joins import join_null_safe
from caretally.tables.funding import is_reportable

AWAITING_ASSESSMENT = "Waiting for Assessment"
AWAITING_INITIATION = "Waiting for Service Initiation"
ON_WAITLIST = "On Waitlist"
NOT_ADMITTED = "Not Admitted"
ACTIVE = "Active"
ON_HOLD = "On Hold"
INACTIVE = "Inactive"

# Tie-break order for statuses that start on the same day. Unknown statuses sort last.
RANKED_STATUSES = (AWAITING_ASSESSMENT, ON_WAITLIST, ON_HOLD, ACTIVE, INACTIVE)
KNOWN_STATUSES = (*RANKED_STATUSES, AWAITING_INITIATION, NOT_ADMITTED)
WAITING_STATUSES = (AWAITING_ASSESSMENT, ON_WAITLIST)

HISTORY_COLUMNS = (
    ROW_SEQ,
    PARTICIPANT,
    ENROLLMENT,
    "service_id",
    SERVICE,
    CENTRE,
    STATUS,
    STATUS_START,
    STATUS_END,
    DECISION_DATE,
    REASON,
    AGE_CODE,
    WORKER,
    FIRST_CONTACT,
)

DEBUG_SPELL_LIMIT = 10_000


def status_rank() -> Column:
    """Return the rank used to break ties between statuses that start on the same day."""
    ranks = {status: rank for rank, status in enumerate(RANKED_STATUSES)}
    return map_by_value(F.col(STATUS), ranks).otherwise(len(ranks))


def enrollment_sort_keys() -> list[Column]:
    """Return sort keys within an enrollment: start date (nulls last), status rank, export order."""
    return [F.isnull(STATUS_START), F.col(STATUS_START), status_rank(), F.col(ROW_SEQ)]


def get_status_changes(services: DataFrame) -> DataFrame:
    """Filter to statuses in reportable services, plus refusals ("Not Admitted") in any service.

    Waiting for service initiation does not start a spell, so the previous status continues.
    An unknown status is set to null but still ends the previous spell.
    """
    status = F.col(STATUS)
    starts_spell = is_reportable() & (status != AWAITING_INITIATION)
    return services.filter(starts_spell | (status == NOT_ADMITTED)).withColumn(
        STATUS, F.when(status.isin(*KNOWN_STATUSES), status)
    )


def build_spells(changes: DataFrame, hot_enrollments: HotKeys) -> DataFrame:
    """Build spells that end at the enrollment's next status change, dropping refused enrollments."""
    spells = with_end_dates_and_refusals(changes, hot_enrollments)
    return spells.filter("refusals = 0").select(*HISTORY_COLUMNS)


def with_end_dates_and_refusals(
    changes: DataFrame, hot_enrollments: HotKeys
) -> DataFrame:
    """Add each status change's end date (null if open) and its enrollment's ``refusals`` count.

    Also adds ``closed_on``, the enrollment's latest discharge or refusal date, if any.
    """
    return hot_enrollments.route(
        changes, usual=_with_window_columns, hot=_with_window_columns_by_day
    )


def get_current_spells(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each enrollment's latest spell that started on or before ``as_of_date``."""
    spell = F.struct(
        ROW_SEQ, PARTICIPANT, CENTRE, SERVICE, STATUS, STATUS_START, WORKER
    )
    return (
        history.filter(F.col(STATUS_START) <= as_of_date)
        .groupBy(ENROLLMENT)
        .agg(F.max_by(spell, F.struct(*enrollment_sort_keys())).alias("latest"))
        .select(ENROLLMENT, "latest.*")
    )


def fill_open_end_dates(spells: DataFrame, open_end: date) -> DataFrame:
    """Fill null end dates with ``open_end``. These occur when no dated status follows a spell."""
    return spells.withColumn(STATUS_END, F.coalesce(STATUS_END, F.lit(open_end)))


def get_last_spells(history: DataFrame, limit: int = DEBUG_SPELL_LIMIT) -> DataFrame:
    """Return the last ``limit`` spells by enrollment ID and spell order, with end dates unchanged."""
    descending_keys = [
        key.desc() for key in (F.col(ENROLLMENT), *enrollment_sort_keys())
    ]
    return history.orderBy(*descending_keys).limit(limit)


def _with_window_columns(changes: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy(ENROLLMENT).orderBy(*enrollment_sort_keys())
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closing_date = F.when(
        F.col(STATUS).isin(INACTIVE, NOT_ADMITTED), F.col(STATUS_START)
    )
    return changes.withColumns(
        {
            STATUS_END: F.lead(STATUS_START).over(ordered_window),
            "refusals": F.count_if(F.col(STATUS) == NOT_ADMITTED).over(
                unbounded_window
            ),
            "closed_on": F.max(closing_date).over(unbounded_window),
        }
    )


def _with_window_columns_by_day(changes: DataFrame) -> DataFrame:
    """Apply the window to the last row per day and status; other rows end on their start date."""
    keys = [ENROLLMENT, STATUS_START, STATUS]
    last_rows = changes.groupBy(*keys).agg(F.max(ROW_SEQ).alias(ROW_SEQ))
    windowed = _with_window_columns(last_rows).withColumnRenamed(ROW_SEQ, "last_row")
    is_last = F.col(ROW_SEQ) == F.col("last_row")
    end_date = F.when(is_last, F.col(STATUS_END)).otherwise(F.col(STATUS_START))
    return (
        join_null_safe(changes, windowed, keys, "left")
        .withColumn(STATUS_END, end_date)
        .drop("last_row")
    )
