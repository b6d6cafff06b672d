"""One query per statistic, computed from a data directory at every grain it is reported at."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from caretally.columns import GRAIN, SERVICE
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.statistics import contact_counts, episode_counts, headcounts, individuals
from caretally.statistics.contact_counts import count_contacts
from caretally.statistics.episode_counts import count_episodes
from caretally.statistics.individuals import explode_to_person_days
from caretally.tables.report_tables import ReportTables


def meals_delivered(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 248: meals delivered per day, by type (hot, frozen or side dish)."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.meals_delivered())


def provider_interactions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 265: individual contacts multiplied by staff count, by duration class."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.provider_interactions())


def provider_group_interactions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 266: staff at group sessions, counted once per session, by duration class."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.provider_group_interactions())


def mental_health_visits(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistics 450 and 451 in mental health: the top-ranked visit per person and day."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.mental_health_visits())


def support_service_visits(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistics 450 and 451 in support services: units of individual contact, by mode and age."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.support_service_visits())


def unidentified_interactions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 452: individual contacts with unregistered people."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.unidentified_interactions(options))


def hours_of_care(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 454: hours of direct care per day, by age code."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.hours_of_care())


def attendance_days(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistics 483 and 484: one attendance per person and day, preferring in-person contacts."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.attendance_days())


def group_attendance(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 491: attendances at group sessions, by registered and unregistered people."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.group_attendance(options))


def group_sessions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 492: group sessions held, classified as virtual or by duration."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.group_sessions())


def assessment_outcomes(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 512: completed assessments, by the outcome recorded in the note."""
    tables = ReportTables(spark, data_dir, options)
    return count_contacts(tables, contact_counts.assessment_outcomes())


def resident_admissions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 401: admissions to residential centres; overlapping stays count once."""
    tables = ReportTables(spark, data_dir, options)
    return count_episodes(tables, episode_counts.resident_admissions())


def days_waited_for_service(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 407: days on the waitlist, attributed to the day the wait ends."""
    tables = ReportTables(spark, data_dir, options)
    return count_episodes(tables, episode_counts.days_waited_for_service_rule())


def days_waited_for_assessment(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 407: days from referral to decision, attributed to the day the wait ends."""
    tables = ReportTables(spark, data_dir, options)
    return count_episodes(tables, episode_counts.days_waited_for_assessment())


def service_discharges(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistics 410 and 513: discharges, by age for residents and otherwise by reason."""
    tables = ReportTables(spark, data_dir, options)
    return count_episodes(tables, episode_counts.service_discharges())


def new_referrals(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 489: people accepted for service; overlapping enrollments count once."""
    tables = ReportTables(spark, data_dir, options)
    return count_episodes(tables, episode_counts.new_referrals())


def organization_admissions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 501: admissions to the organization, per recipient code."""
    return episode_counts.organization_admissions(
        ReportTables(spark, data_dir, options)
    )


def first_service_by_visit(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 506 under verB: first services, dated by the noted first contact."""
    return episode_counts.first_service_by_visit(ReportTables(spark, data_dir, options))


def files_closed(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 511: client files closed by the organization."""
    return episode_counts.files_closed(ReportTables(spark, data_dir, options))


def resident_days(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 403: daily count of residents, by age band."""
    return headcounts.resident_days(ReportTables(spark, data_dir, options))


def waiting_for_service(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 406: daily count of people on the waitlist."""
    return headcounts.count_waiting_for_service(ReportTables(spark, data_dir, options))


def waiting_for_assessment(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 406 99: daily count of people waiting for an assessment."""
    return headcounts.waiting_for_assessment(ReportTables(spark, data_dir, options))


def first_service_by_enrollment(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 506 under verA: first services, dated by the start of the enrollment."""
    return headcounts.first_service_by_enrollment(
        ReportTables(spark, data_dir, options)
    )


def served_enrolled_and_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 455: people served by a centre or service, on enrolled days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verA"))
    return explode_to_person_days(individuals.get_individuals_served(tables))


def served_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 455: people served by a centre or service, on days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verB"))
    return explode_to_person_days(individuals.get_individuals_served(tables))


def served_enrolled(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 455: people served by a centre or service, on every enrolled day."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verC"))
    return explode_to_person_days(individuals.get_individuals_served(tables))


def organization_served_enrolled_and_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 855: people served by the organization, on enrolled days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verA"))
    return explode_to_person_days(
        individuals.get_organization_individuals_served(tables)
    ).drop(GRAIN, SERVICE)


def organization_served_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 855: people served by the organization, on days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verB"))
    return explode_to_person_days(
        individuals.get_organization_individuals_served(tables)
    ).drop(GRAIN, SERVICE)


def organization_served_enrolled(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 855: people served by the organization, on every enrolled day."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verC"))
    return explode_to_person_days(
        individuals.get_organization_individuals_served(tables)
    ).drop(GRAIN, SERVICE)


def french_served_enrolled_and_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 950: French speakers served, on enrolled days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verA"))
    return explode_to_person_days(individuals.get_french_speakers_served(tables))


def french_served_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 950: French speakers served, on days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verB"))
    return explode_to_person_days(individuals.get_french_speakers_served(tables))


def french_served_enrolled(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 950: French speakers served, on every enrolled day."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verC"))
    return explode_to_person_days(individuals.get_french_speakers_served(tables))


def needs_served_enrolled_and_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 955: people served by special need, on enrolled days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verA"))
    return explode_to_person_days(individuals.get_individuals_served_by_need(tables))


def needs_served_visited(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 955: people served by special need, on days with a visit."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verB"))
    return explode_to_person_days(individuals.get_individuals_served_by_need(tables))


def needs_served_enrolled(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Statistic 955: people served by special need, on every enrolled day."""
    tables = ReportTables(spark, data_dir, replace(options, fc_455_version="verC"))
    return explode_to_person_days(individuals.get_individuals_served_by_need(tables))
