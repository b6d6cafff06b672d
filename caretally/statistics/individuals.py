"""Statistics of individuals served: by centre, by the organization, in French and by need.

Distinct counts are not additive across days, so these statistics retain the participant ID. Each
returns day sets per scope, account and participant. Period counts are computed directly from the
sets, and ``explode_to_person_days`` expands them into rows for the report files.

``fc_455_version`` determines on which days a person is served: when enrolled and visited (verA),
when visited (verB) or when enrolled (verC). Visits of any duration count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    AGE_CODE,
    BIRTH_DATE,
    CENTRE,
    DAYS,
    GRAIN,
    LANGUAGE,
    MONTH,
    NEED,
    PARTICIPANT,
)
from caretally.functions.accounts import (
    MENTAL_HEALTH,
    ORGANIZATION_CENTRE,
    SUPPORT,
    account,
    concat_with_na,
    need_code,
    recipient_code,
    sector,
)
from caretally.operators import day_sets
from caretally.operators.grains import (
    ALL_GRAINS,
    BY_CENTRE,
    BY_ORGANIZATION,
    BY_SERVICE,
    CENTRE_AND_SERVICE,
    SCOPE,
    Grains,
    explode_grains,
)
from caretally.operators.joins import join_null_safe
from caretally.statistics.rules import STATISTIC_KEYS
from caretally.tables.census import with_age_band
from caretally.tables.contacts import DIRECT_CARE
from caretally.tables.history import ACTIVE
from caretally.tables.people import FRENCH, SPEAKS_FRENCH, oldest_band_in_quarter
from caretally.tables.report_tables import ReportTables

SECTOR = "sector"
PERSON_SCOPE_KEYS = (PARTICIPANT, *SCOPE)


def get_individuals_served(
    tables: ReportTables, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """455: individuals served by a centre or service, in their oldest age band of the quarter."""
    is_reporting_centre = tables.centres.reporting("455")
    if tables.options.served_needs_enrollment:
        enrolled_days = tables.census_days(ACTIVE)
        served_days = with_age_band(
            _get_served_days_by_grain(
                tables, enrolled_days, is_reporting_centre, grains, [AGE_CODE]
            )
        )
    else:
        visit_days = explode_grains(
            tables.visit_days.filter(is_reporting_centre), grains
        )
        served_days = day_sets.union_by_key(visit_days, [*PERSON_SCOPE_KEYS, AGE_CODE])
    age_band = oldest_band_in_quarter(PERSON_SCOPE_KEYS, MONTH)
    return _assign_account(served_days, account("455", recipient_code(), age_band))


def get_organization_individuals_served(tables: ReportTables) -> DataFrame:
    """855: individuals served by the organization, per sector.

    A visit in either sector matches an enrollment in both. When counting by visits alone,
    only support service visits are read, and their participants are reported under both sectors.
    """
    keys = [PARTICIPANT, SECTOR]
    if tables.options.served_needs_enrollment:
        enrolled_days = tables.census_days(ACTIVE).withColumn(SECTOR, sector())
        served_days = with_age_band(
            _get_served_days(tables, enrolled_days, keys, _explode_sectors, [AGE_CODE])
        )
    else:
        visit_days = tables.visit_days.filter(sector() == SUPPORT)
        served_days = _explode_sectors(
            day_sets.union_by_key(visit_days, [PARTICIPANT, AGE_CODE])
        )
    age_code = concat_with_na(
        "", "5", F.substring(oldest_band_in_quarter(keys, MONTH), 1, 1)
    )
    return _assign_account(
        explode_grains(served_days, [BY_ORGANIZATION]),
        account("855", F.col(SECTOR), age_code),
    )


def get_french_speakers_served(
    tables: ReportTables, grains: Grains = ALL_GRAINS
) -> DataFrame:
    """950: French-speaking individuals served.

    When counting by visits alone, the language comes from the visit record, and the service
    grain counts only direct care.
    """
    is_reporting_centre = tables.centres.reporting("950")
    grain = F.col(GRAIN)
    if tables.options.served_needs_enrollment:
        enrolled_days = tables.census_days(ACTIVE).filter(SPEAKS_FRENCH)
        served_days = _get_served_days_by_grain(
            tables, enrolled_days, is_reporting_centre, grains
        )
    else:
        visit_days = explode_grains(
            tables.visit_days.filter(is_reporting_centre & (F.col(LANGUAGE) == FRENCH)),
            grains,
        )
        eligible_days = visit_days.filter((grain != BY_SERVICE) | F.col(DIRECT_CARE))
        served_days = day_sets.union_by_key(eligible_days, PERSON_SCOPE_KEYS)
    return _assign_account(
        served_days,
        F.when(grain == BY_ORGANIZATION, "950 10 80").otherwise("950 80 10"),
    )


def get_individuals_served_by_need(
    tables: ReportTables, grains: Grains = ALL_GRAINS
) -> DataFrame:
    """955: individuals served, counted once per recorded special need.

    Needs come from the client files and are reported by organization and by service, both under
    the organization's centre. When counting by visits alone, the need comes from the visit
    record and is reported by centre and by service. The remaining grain is skipped.
    """
    is_reporting_centre = tables.centres.reporting("955")
    if tables.options.served_needs_enrollment:
        grains = [grain for grain in grains if grain != BY_CENTRE]
        served_days = _get_served_days_by_grain(
            tables, tables.census_days(ACTIVE), is_reporting_centre, grains, [NEED]
        )
        if NEED not in served_days.columns:
            needs = tables.participants.select(PARTICIPANT, NEED).distinct()
            served_days = join_null_safe(served_days, needs, [PARTICIPANT])
        served_days = served_days.withColumn(CENTRE, F.lit(ORGANIZATION_CENTRE))
    else:
        grains = [grain for grain in grains if grain != BY_ORGANIZATION]
        visit_days = explode_grains(
            tables.visit_days.filter(is_reporting_centre & F.isnotnull(NEED)), grains
        )
        served_days = day_sets.union_by_key(visit_days, [*PERSON_SCOPE_KEYS, NEED])
    return _assign_account(
        served_days, account("955", recipient_code(), need_code(F.col(NEED)))
    )


def explode_to_person_days(served_days: DataFrame) -> DataFrame:
    """Explode the day sets of a statistic from this module into one row per person and day."""
    return day_sets.explode_to_dates(served_days).select(*STATISTIC_KEYS, PARTICIPANT)


def _get_served_days_by_grain(
    tables: ReportTables,
    enrolled_days: DataFrame,
    is_reporting_centre: Column,
    grains: Grains,
    attribute_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the served days of people enrolled in the reporting centres, at each grain.

    At the organization grain, a visit in any centre counts. The other grains filter out visits in
    non-reporting centres only after the keys are added, so all statistics can reuse one shuffle
    of the visits.
    """

    def add_visit_keys(visits: DataFrame) -> DataFrame:
        keyed_visits = explode_grains(visits, grains)
        return (
            keyed_visits
            if BY_ORGANIZATION in grains
            else keyed_visits.filter(is_reporting_centre)
        )

    enrolled_days = explode_grains(enrolled_days.filter(is_reporting_centre), grains)
    return _get_served_days(
        tables, enrolled_days, PERSON_SCOPE_KEYS, add_visit_keys, attribute_cols
    )


def _get_served_days(
    tables: ReportTables,
    enrolled_days: DataFrame,
    keys: Sequence[str],
    add_visit_keys: Callable[[DataFrame], DataFrame],
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Return the enrolled days per key, limited to days with a visit if the options require one.

    ``add_visit_keys`` adds the join keys to the visits, which are only read when required.
    A stored census has ``attribute_cols`` for each day, so they are used as extra grouping columns.
    A census built from spells has the birth date instead, and the caller derives the attributes
    afterwards, on fewer rows.
    """
    group_cols = [
        col_name for col_name in attribute_cols if col_name in enrolled_days.columns
    ]
    passthrough_cols = [BIRTH_DATE] if BIRTH_DATE in enrolled_days.columns else []
    if not tables.options.served_needs_visit:
        return day_sets.union_by_key(
            enrolled_days, [*keys, *group_cols, *passthrough_cols]
        )
    visit_days = add_visit_keys(tables.visit_days)
    if group_cols:
        return day_sets.intersect_per_group(enrolled_days, visit_days, keys, group_cols)
    return day_sets.intersect(enrolled_days, visit_days, keys, passthrough_cols)


def _explode_sectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SECTOR, F.explode(F.lit([SUPPORT, MENTAL_HEALTH])))


def _assign_account(served_days: DataFrame, account_code: Column) -> DataFrame:
    return served_days.select(
        *SCOPE, account_code.alias(ACCOUNT), PARTICIPANT, MONTH, DAYS
    )
