"""Care pathway analytics: referral outcomes, length of stay, readmissions and idle enrollments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    CENTRE,
    ENROLLMENT,
    PARTICIPANT,
    QUARTER_END,
    ROW_SEQ,
    SERVICE,
    STATUS,
    STATUS_START,
    WORKER,
)
from caretally.functions.cases import case_when
from caretally.functions.periods import quarter_end
from caretally.operators.as_of import with_nearest_events
from caretally.operators.hot_keys import HotKeys
from caretally.sources.parquet import stage
from caretally.tables.episodes import IDLE_DAYS
from caretally.tables.funding import is_reportable
from caretally.tables.history import (
    ACTIVE,
    INACTIVE,
    NOT_ADMITTED,
    get_current_spells,
    enrollment_sort_keys,
)
from caretally.tables.report_tables import ReportTables

ADMISSION = "admission_date"
DISCHARGE = "discharge_date"

# Maps each referral outcome to its status, in order of precedence: the first match wins.
OUTCOMES = {"refused": NOT_ADMITTED, "admitted": ACTIVE, "withdrawn": INACTIVE}


def referral_outcomes(tables: ReportTables) -> DataFrame:
    """Return the count, share and mean days elapsed per referral quarter, centre and outcome."""
    report_date = F.lit(tables.options.report_date)
    referrals = (
        tables.services.filter(is_reportable() & (F.col(STATUS_START) <= report_date))
        .groupBy(ENROLLMENT)
        .agg(
            F.min_by(CENTRE, F.struct(STATUS_START, ROW_SEQ)).alias(CENTRE),
            F.min(STATUS_START).alias("referred"),
            *(
                F.min(_status_start_date(status)).alias(name)
                for name, status in OUTCOMES.items()
            ),
        )
    )
    outcome = case_when((F.isnotnull(name), name) for name in OUTCOMES).otherwise(
        "open"
    )
    days_elapsed = F.datediff(F.coalesce(*OUTCOMES, report_date), "referred")
    centre_total = F.sum("referrals").over(Window.partitionBy(QUARTER_END, CENTRE))
    group_keys = (
        quarter_end("referred").alias(QUARTER_END),
        CENTRE,
        outcome.alias("outcome"),
    )
    return (
        referrals.groupBy(*group_keys)
        .agg(F.count("*").alias("referrals"), F.avg(days_elapsed).alias("mean_days"))
        .withColumn("share", F.col("referrals") / centre_total)
        .select(QUARTER_END, CENTRE, "outcome", "referrals", "share", "mean_days")
    )


def build_stays(tables: ReportTables) -> DataFrame:
    """Return each admitted enrollment's first admission and next discharge (null if still open)."""
    active_sort_key = F.when(F.col(STATUS) == ACTIVE, F.struct(*enrollment_sort_keys()))
    admission = F.struct(PARTICIPANT, CENTRE, F.col(STATUS_START).alias(ADMISSION))
    closures_since_admission = F.filter(
        "closures", lambda day: day >= F.col("first")[ADMISSION]
    )
    return (
        tables.history.filter(F.col(STATUS_START) <= tables.options.report_date)
        .filter(F.col(STATUS).isin(ACTIVE, INACTIVE))
        .groupBy(ENROLLMENT)
        .agg(
            F.min_by(admission, active_sort_key).alias("first"),
            # The set is bounded by the number of distinct dates, not by the enrollment's row count.
            F.collect_set(_status_start_date(INACTIVE)).alias("closures"),
        )
        .filter("first IS NOT NULL")
        .select(
            ENROLLMENT,
            "first.*",
            F.array_min(closures_since_admission).alias(DISCHARGE),
        )
    )


def length_of_stay_curve(tables: ReportTables) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of stays exceeding each length, per centre."""
    stay_days = F.datediff(
        F.coalesce(DISCHARGE, F.lit(tables.options.report_date)), ADMISSION
    )
    running_window = Window.partitionBy(CENTRE).orderBy("stay_days")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stay_count = F.col("discharged") + F.col("still_open")
    survival_probability = F.product(1 - F.col("discharged") / F.col("at_risk")).over(
        running_window
    )
    return (
        build_stays(tables)
        .groupBy(CENTRE, stay_days.alias("stay_days"))
        .agg(
            F.count(DISCHARGE).alias("discharged"),
            F.count_if(F.isnull(DISCHARGE)).alias("still_open"),
        )
        .withColumn(
            "at_risk",
            F.sum(stay_count).over(unbounded_window)
            - F.sum(stay_count).over(running_window)
            + stay_count,
        )
        .select(CENTRE, "stay_days", "at_risk", "discharged", "still_open")
        .withColumn("share_remaining", survival_probability)
    )


def readmissions(tables: ReportTables) -> DataFrame:
    """Return each discharge's ongoing-stay flag and next admission, overall and in the same centre.

    Admissions are found with an as-of lookup on the day before discharge, which avoids a
    self-join of each participant's stays.
    """
    stays = stage(build_stays(tables).filter(F.isnotnull(PARTICIPANT)))
    hot_keys = tables.hot_keys[PARTICIPANT]
    discharges = stays.filter(F.isnotnull(DISCHARGE)).withColumn(
        ADMISSION, F.date_sub(DISCHARGE, 1)
    )
    stays = stays.withColumn(
        DISCHARGE, F.coalesce(DISCHARGE, F.lit(tables.options.open_end))
    )
    days_until_next = F.datediff(F.col("later")[ADMISSION], DISCHARGE)
    with_readmission = _with_next_admission(
        discharges, stays, [PARTICIPANT, CENTRE], hot_keys
    ).select(*discharges.columns, days_until_next.alias("days_to_readmission"))
    return _with_next_admission(
        stage(with_readmission), stays, [PARTICIPANT], hot_keys
    ).select(
        ENROLLMENT,
        PARTICIPANT,
        CENTRE,
        DISCHARGE,
        (F.col("previous.reach") > F.col(DISCHARGE))
        .eqNullSafe(True)
        .alias("still_in_care"),
        F.col("later")[ENROLLMENT].alias("next_enrollment_id"),
        F.col("later")[CENTRE].alias("next_centre"),
        days_until_next.alias("days_to_next_admission"),
        "days_to_readmission",
    )


def idle_enrollments(tables: ReportTables, idle_limit: int = IDLE_DAYS) -> DataFrame:
    """Return active enrollments with no participant visit in the centre for ``idle_limit`` days."""
    report_date = F.lit(tables.options.report_date)
    keys = [PARTICIPANT, CENTRE]
    current_spells = get_current_spells(tables.history, tables.options.report_date)
    active = current_spells.filter(F.col(STATUS) == ACTIVE).withColumn(
        ACTIVITY_DATE, report_date
    )
    last_visits = (
        tables.visits.filter(F.col(ACTIVITY_DATE) <= report_date)
        .groupBy(*keys)
        .agg(F.max(ACTIVITY_DATE).alias(ACTIVITY_DATE))
    )
    last_visit_date = F.col("previous")[ACTIVITY_DATE]
    return (
        with_nearest_events(
            active, last_visits, keys, ACTIVITY_DATE, tables.hot_keys[PARTICIPANT]
        )
        .select(
            ENROLLMENT,
            *keys,
            SERVICE,
            WORKER,
            STATUS_START,
            last_visit_date.alias("last_visit_date"),
            F.datediff(report_date, F.greatest(last_visit_date, STATUS_START)).alias(
                "idle_days"
            ),
        )
        .filter(F.col("idle_days") >= idle_limit)
    )


def _status_start_date(status: str) -> Column:
    return F.when(F.col(STATUS) == status, F.col(STATUS_START))


def _with_next_admission(
    discharges: DataFrame, stays: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add the key's next stay (``later``) and the latest end of prior stays (``previous.reach``).

    A zero-day stay is admitted on its own discharge date and could match itself, so each
    admission date carries both its first stay and the following one as a fallback.
    """
    day_window = Window.partitionBy(*keys, ADMISSION).orderBy(ENROLLMENT)
    first_two_stays = stays.withColumn("place", F.row_number().over(day_window)).filter(
        "place <= 2"
    )
    latest_discharges = stays.groupBy(*keys, ADMISSION).agg(
        F.max(DISCHARGE).alias(DISCHARGE)
    )
    events = first_two_stays.withColumn(
        "stay", F.struct(ADMISSION, ENROLLMENT, CENTRE)
    ).unionByName(
        latest_discharges.withColumn("place", F.lit(0)), allowMissingColumns=True
    )
    timeline_window = Window.partitionBy(*keys).orderBy(ADMISSION, "place")
    admission_days = events.select(
        *keys,
        ADMISSION,
        "place",
        "stay",
        F.expr("lead(stay) IGNORE NULLS").over(timeline_window).alias("runner_up"),
        F.max(DISCHARGE).over(timeline_window).alias("reach"),
    ).filter("place = 1")
    first_stay = F.col("next.stay")
    fallback_stay = F.col("next.runner_up")
    next_stay = F.when(
        first_stay[ENROLLMENT] == F.col(ENROLLMENT), fallback_stay
    ).otherwise(first_stay)
    joined = with_nearest_events(discharges, admission_days, keys, ADMISSION, hot_keys)
    return joined.withColumn("later", next_stay)
