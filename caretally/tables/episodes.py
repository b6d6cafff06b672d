"""Merge each participant's overlapping spells into episodes, so a stay or wait counts once.

There are three episode types. Care and waiting episodes run from the start of their first spell
to the end of their last. A discharge episode is the intersection of closed enrollments that
overlap between decision and discharge; its date and reason come from the first of them. An
episode whose spells have several supplied age codes produces one row per code.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    AGE_CODE,
    CENTRE,
    DECISION_DATE,
    ENROLLMENT,
    FIRST_CONTACT,
    GRAIN,
    PARTICIPANT,
    REASON,
    RECIPIENT,
    ROW_SEQ,
    SERVICE,
    STATUS,
    STATUS_END,
    STATUS_START,
)
from caretally.functions.accounts import concat_with_na, reason_code, recipient_code
from caretally.functions.aggregates import min_or_null
from caretally.operators.grains import (
    ALL_GRAINS,
    BY_ORGANIZATION,
    Grains,
    explode_grains,
)
from caretally.operators.hot_keys import Transform
from caretally.operators.overlaps import (
    END,
    EPISODE_END,
    EPISODE_START,
    ISLAND,
    START,
    TIEBREAK,
    merge_overlaps,
    first_range_value,
    last_range_value,
)
from caretally.operators.periods import merge_periods
from caretally.tables.history import ACTIVE, INACTIVE, WAITING_STATUSES
from caretally.tables.report_tables import ReportTables

# Number of days without a visit after which care is considered ended.
IDLE_DAYS = 90

# The (start, end) column names that define a spell's interval for merging.
Span = tuple[str, str]
STATUS_SPAN: Span = (STATUS_START, STATUS_END)
DECISION_TO_END_SPAN: Span = (DECISION_DATE, STATUS_END)
DECISION_TO_DISCHARGE_SPAN: Span = (DECISION_DATE, STATUS_START)


def merge_spells(
    tables: ReportTables,
    spells: DataFrame,
    span: Span,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    numbered: bool = False,
    lists: Sequence[str] = (),
    repeat: Transform | None = None,
) -> DataFrame:
    """Aggregate overlapping spells to one row per participant, key, episode and supplied age code.

    All spells for a key must have the same status. Ties on start date are broken by history order.
    ``repeat`` expands each spell into several rows, such as one per grain, after a participant's
    spells have been colocated.
    """
    start_col, end_col = span
    is_undated = F.isnull(STATUS_START).alias("undated")
    range_columns = {
        START: F.col(start_col),
        END: F.coalesce(end_col, F.lit(tables.options.open_end)),
        TIEBREAK: F.struct(ENROLLMENT, is_undated, STATUS_START, ROW_SEQ),
    }
    return merge_overlaps(
        spells if repeat else spells.withColumns(range_columns),
        [PARTICIPANT, *keys],
        aggregates,
        tables.hot_keys[PARTICIPANT],
        split_by=[AGE_CODE],
        numbered=numbered,
        lists=lists,
        expand=repeat and (lambda df: repeat(df).withColumns(range_columns)),
    )


def days_waited() -> Column:
    """Return an aggregate for the days from an episode's start to the end of its last spell."""
    return F.datediff(last_range_value(END), F.min(START)).cast("double")


def build_care_episodes(
    tables: ReportTables, grains: Grains = ALL_GRAINS, with_lists: bool = True
) -> DataFrame:
    """Merge overlapping active spells into episodes of care."""
    return _build_episodes_with_lineage(
        tables,
        tables.spells_in(ACTIVE),
        STATUS_SPAN,
        grains,
        with_lists,
        dates=(F.min(START), last_range_value(END)),
        details={name: min_or_null(name) for name in (FIRST_CONTACT, ENROLLMENT)},
    ).drop(STATUS)


def build_discharge_episodes(
    tables: ReportTables, grains: Grains = ALL_GRAINS, with_lists: bool = True
) -> DataFrame:
    """Intersect overlapping closed enrollments to get a single discharge date and reason."""
    return _build_episodes_with_lineage(
        tables,
        tables.spells_in(INACTIVE).withColumn("reason_code", reason_code(REASON)),
        DECISION_TO_DISCHARGE_SPAN,
        grains,
        with_lists,
        dates=(F.max(START), first_range_value(END)),
        details={"reason_code": first_range_value("reason_code")},
    ).drop(STATUS)


def build_waiting_episodes(
    tables: ReportTables, grains: Grains = ALL_GRAINS, with_lists: bool = True
) -> DataFrame:
    """Merge assessment waits and service waits separately, and compute each episode's duration."""
    return _build_episodes_with_lineage(
        tables,
        tables.spells_in(*WAITING_STATUSES),
        STATUS_SPAN,
        grains,
        with_lists,
        dates=(F.min(START), last_range_value(END)),
        details={"days_waited": days_waited()},
    )


def build_contact_episodes(
    tables: ReportTables, idle_limit: int = IDLE_DAYS, grains: Grains = ALL_GRAINS
) -> DataFrame:
    """Sessionize visits into episodes of care, with an inactivity gap of ``idle_limit`` days."""
    if idle_limit < 0:
        raise ValueError(f"idle_limit must not be negative, not {idle_limit}")
    report_date = tables.options.report_date
    visits = tables.visits.filter(F.col(ACTIVITY_DATE) <= report_date)
    periods = visits.withColumn("idle_from", F.date_add(ACTIVITY_DATE, idle_limit))
    episodes = merge_periods(periods, ACTIVITY_DATE, "idle_from", report_date, grains)
    return episodes.withColumnRenamed("periods", "visits")


def _build_episodes_with_lineage(
    tables: ReportTables,
    spells: DataFrame,
    span: Span,
    grains: Grains,
    with_lists: bool,
    dates: tuple[Column, Column],
    details: Mapping[str, Column],
) -> DataFrame:
    """Build numbered episodes with optional lineage lists that trace them to their source spells.

    The lists grow with the number of spells in an episode. Statistics do not need them and never
    build them.
    """
    lineage_sources = {
        "all_starts": span[0],
        "all_ends": span[1],
        "all_funder_service_codes": CENTRE,
        "all_service_names": SERVICE,
        "all_service_status_reasons": REASON,
    }
    lists = list(lineage_sources) if with_lists else []
    lineage_columns = {
        name: concat_with_na("", F.col(lineage_sources[name]).cast("string"))
        for name in lists
    }
    spells = explode_grains(
        spells.withColumns({RECIPIENT: recipient_code(), **lineage_columns}), grains
    )
    aggregates = {EPISODE_START: dates[0], EPISODE_END: dates[1], **details}
    keys = [STATUS, GRAIN, RECIPIENT, CENTRE, SERVICE]
    return merge_spells(
        tables, spells, span, keys, aggregates, numbered=True, lists=lists
    ).select(
        STATUS,
        GRAIN,
        PARTICIPANT,
        RECIPIENT,
        F.when(F.col(GRAIN) != BY_ORGANIZATION, F.col(CENTRE)).alias(CENTRE),
        SERVICE,
        AGE_CODE,
        ISLAND,
        EPISODE_START,
        EPISODE_END,
        *lists,
        *details,
    )
