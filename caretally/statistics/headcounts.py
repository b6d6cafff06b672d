"""Daily distinct counts of people in the census."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    AGE_CODE,
    DAYS,
    GRAIN,
    MONTH,
    PARTICIPANT,
    STATUS,
    VALUE,
)
from caretally.functions.accounts import account, recipient_code
from caretally.functions.cases import map_by_value
from caretally.operators import day_sets
from caretally.operators.grains import (
    BY_SERVICE,
    CENTRE_AND_SERVICE,
    SCOPE,
    Grains,
    explode_grains,
)
from caretally.operators.joins import union_all
from caretally.statistics.rules import STATISTIC_KEYS
from caretally.tables.census import (
    get_age_source_column,
    days_after_start,
    with_age_band,
)
from caretally.tables.history import ACTIVE, AWAITING_ASSESSMENT, ON_WAITLIST
from caretally.tables.report_tables import ReportTables

# A centre reports a status only if the code table lists this account prefix for the centre.
ACCOUNT_PREFIX_BY_STATUS = {
    ACTIVE: "403",
    ON_WAITLIST: "406",
    AWAITING_ASSESSMENT: "406 99",
}


def resident_days(
    tables: ReportTables, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Count residents per day (403), by their age band on that day."""
    return compute_daily_headcounts(tables, grains, [ACTIVE])


def count_waiting_for_service(
    tables: ReportTables, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Count people on the waitlist (406). At service grain, a wait's first day is excluded."""
    return compute_daily_headcounts(tables, grains, [ON_WAITLIST])


def waiting_for_assessment(
    tables: ReportTables, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Count people waiting for an assessment (406 99)."""
    return compute_daily_headcounts(tables, grains, [AWAITING_ASSESSMENT])


def compute_daily_headcounts(
    tables: ReportTables,
    grains: Grains,
    statuses: Sequence[str] = tuple(ACCOUNT_PREFIX_BY_STATUS),
) -> DataFrame:
    """Count the people in each given status per day, in a single pass over the census."""
    status = F.col(STATUS)
    recipient = recipient_code()
    status_filters = [
        (status == name) & tables.centres.reporting(ACCOUNT_PREFIX_BY_STATUS[name])
        for name in statuses
    ]
    skips_first_day = (status == ON_WAITLIST) & (F.col(GRAIN) == BY_SERVICE)
    day_mask = F.when(skips_first_day, days_after_start()).otherwise(F.col(DAYS))

    def get_person_days(batch: ReportTables) -> DataFrame:
        census_df = explode_grains(
            batch.census_days(*statuses).filter(reduce(or_, status_filters)), grains
        )
        group_keys = [PARTICIPANT, get_age_source_column(census_df), STATUS, *SCOPE]
        return day_sets.union_by_key(
            day_sets.restrict_days(census_df, day_mask), group_keys
        )

    person_days_df = with_age_band(union_all(map(get_person_days, tables.by_person())))
    accounts_by_status = {
        ACTIVE: account("403", recipient, F.col(AGE_CODE)),
        ON_WAITLIST: account("406", recipient, "20"),
        AWAITING_ASSESSMENT: account("406", "99", "10"),
    }
    return _count_by_account(person_days_df, map_by_value(status, accounts_by_status))


def first_service_by_enrollment(
    tables: ReportTables, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Count people who start a service on a day when they have no ongoing service (506)."""
    ongoing_mask = F.bit_or(F.col(DAYS).bitwiseAND(days_after_start()))

    def get_start_days(batch: ReportTables) -> DataFrame:
        census_df = explode_grains(
            batch.census_days(ACTIVE).filter(tables.centres.reporting("506")), grains
        )
        return (
            census_df.groupBy(
                PARTICIPANT, get_age_source_column(census_df), *SCOPE, MONTH
            )
            .agg(F.bit_or(DAYS).bitwiseXOR(ongoing_mask).alias(DAYS))
            .filter(f"{DAYS} != 0")
        )

    start_days_df = union_all(map(get_start_days, tables.by_person()))
    return _count_by_account(
        with_age_band(start_days_df), account("506", recipient_code(), F.col(AGE_CODE))
    )


def _count_by_account(person_days_df: DataFrame, account_code: Column) -> DataFrame:
    person_days_df = person_days_df.withColumn(ACCOUNT, account_code)
    counts_df = day_sets.count_per_date(person_days_df, [*SCOPE, ACCOUNT], value=DAYS)
    return counts_df.select(*STATISTIC_KEYS, F.col(VALUE).cast("double"))
