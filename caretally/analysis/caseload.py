"""Historical caseloads per worker and projected caseloads per centre."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    CENTRE,
    ENROLLMENT,
    MONTH,
    PARTICIPANT,
    STATUS,
    STATUS_START,
    WORKER,
)
from caretally.functions.periods import month_start
from caretally.operators import day_sets
from caretally.tables.history import (
    ACTIVE,
    RANKED_STATUSES,
    enrollment_sort_keys,
    status_rank,
)
from caretally.tables.report_tables import ReportTables

MONTHS_OBSERVED = 12
MONTHS_AHEAD = 12

# Each Markov state is encoded as the rank of the enrollment's status.
STATES = range(len(RANKED_STATUSES))
NOT_ENROLLED_STATE = len(STATES)


def worker_caseload(tables: ReportTables) -> DataFrame:
    """Return distinct participants and the mean and peak daily caseload per worker and month."""
    to_date_mask = day_sets.days_through(F.lit(tables.options.report_date))
    active_days = day_sets.restrict_days(
        tables.census_days(ACTIVE).filter(F.isnotnull(WORKER)), to_date_mask
    )
    daily_counts = F.col("daily")
    peak = F.array_max(daily_counts)
    person_days = F.aggregate(daily_counts, F.lit(0.0), lambda acc, count: acc + count)
    return (
        day_sets.union_by_key(active_days, [WORKER, PARTICIPANT])
        .groupBy(WORKER, MONTH)
        .agg(F.count("*").alias("individuals"), day_sets.daily_counts().alias("daily"))
        .select(
            WORKER,
            MONTH,
            "individuals",
            (person_days / F.dayofmonth(F.last_day(MONTH))).alias("mean_caseload"),
            peak.alias("peak_caseload"),
            F.date_add(
                MONTH, F.array_position(daily_counts, peak).cast("int") - 1
            ).alias("peak_date"),
        )
    )


def project_caseload(tables: ReportTables) -> DataFrame:
    """Project enrollments per centre and status for the current month and the next twelve.

    The model is a Markov chain with intake. Transition probabilities are estimated from the last
    twelve month-to-month transitions, and new enrollments arrive at that period's average rate.
    """
    initial_counts = _map_states(
        lambda state: _sum_inbound_transitions(
            state, lambda transition: transition.latest
        )
    )
    projection = F.aggregate(
        F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)),
        F.array(initial_counts),
        lambda acc, _: F.array_append(acc, _apply_transitions(F.element_at(acc, -1))),
    )
    return (
        _count_transitions(
            _month_end_states(tables.history, tables.options.report_date)
        )
        .select(CENTRE, F.posexplode(projection).alias("months_ahead", "by_state"))
        .select(
            CENTRE,
            "months_ahead",
            F.posexplode("by_state").alias("state", "enrollments"),
        )
        .select(
            CENTRE,
            "months_ahead",
            F.get(F.lit(list(RANKED_STATUSES)), "state").alias(STATUS),
            "enrollments",
        )
    )


def _month_end_states(history: DataFrame, report_date: date) -> DataFrame:
    """Return each enrollment's first centre and its month-end states up to the report date."""

    def state_at(months_back: int) -> Column:
        has_started = F.col(STATUS_START) < month_start(report_date, 1 - months_back)
        latest_sort_key = F.max(F.when(has_started, F.col("moment")))
        return F.coalesce(
            F.pmod(latest_sort_key, len(STATES)), F.lit(NOT_ENROLLED_STATE)
        )

    return (
        history.filter(F.isnotnull(STATUS) & (F.col(STATUS_START) <= report_date))
        # Pack the start date and status rank into one sort key so max() finds the latest status.
        .withColumn("moment", F.unix_date(STATUS_START) * len(STATES) + status_rank())
        .groupBy(ENROLLMENT)
        .agg(
            F.min_by(CENTRE, F.struct(*enrollment_sort_keys())).alias(CENTRE),
            F.array(*map(state_at, range(MONTHS_OBSERVED, -1, -1))).alias("states"),
        )
    )


def _count_transitions(timelines: DataFrame) -> DataFrame:
    """Collect each centre's transitions into ``moves``, one entry per state pair (at most 36).

    Each entry holds the transition count (``steps``), its probability given the origin state
    (``share``), and the count in the most recent month (``latest``).
    """
    exploded_steps = F.posexplode(F.slice("states", 2, MONTHS_OBSERVED)).alias(
        "step", "target"
    )
    probability = F.col("steps") / F.sum("steps").over(
        Window.partitionBy(CENTRE, "origin")
    )
    transition = F.struct("origin", "target", "steps", "share", "latest")
    return (
        timelines.select(CENTRE, "states", exploded_steps)
        .groupBy(CENTRE, F.get("states", "step").alias("origin"), "target")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(F.col("step") == MONTHS_OBSERVED - 1).alias("latest"),
        )
        .withColumn("share", probability)
        .groupBy(CENTRE)
        .agg(F.sort_array(F.collect_list(transition)).alias("moves"))
    )


def _apply_transitions(enrollments: Column) -> Column:
    """Advance the chain by one month. States with no observed outbound transition are absorbing."""

    def expected_flow(transition: Column) -> Column:
        intake = F.when(
            transition.origin == NOT_ENROLLED_STATE, transition.steps / MONTHS_OBSERVED
        )
        return intake.otherwise(enrollments[transition.origin] * transition.share)

    def next_count(state: Column) -> Column:
        retained = F.when(F.array_contains("moves.origin", state), 0.0).otherwise(
            enrollments[state]
        )
        return retained + _sum_inbound_transitions(state, expected_flow)

    return _map_states(next_count)


def _map_states(value_fn: Callable[[Column], Column]) -> Column:
    return F.transform(F.lit(list(STATES)), value_fn)


def _sum_inbound_transitions(
    state: Column, value_fn: Callable[[Column], Column]
) -> Column:
    inbound = F.filter("moves", lambda transition: transition.target == state)
    return F.aggregate(
        inbound, F.lit(0.0), lambda acc, transition: acc + value_fn(transition)
    )
