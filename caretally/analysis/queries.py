"""Query entry points that run each analysis against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caretally.analysis import (
    caseload,
    clients,
    forecast,
    indicators,
    pathways,
    targets,
    waits,
    year_to_date,
)
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.sources.folders import Folder
from caretally.sources.parquet import publish_tables, stage
from caretally.tables.report_tables import ReportTables


def year_to_date_totals(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the daily year-to-date value of every cumulative statistic, as on the dashboard."""
    tables = ReportTables(spark, data_dir, options).staged(census=False)
    return year_to_date.running_totals(tables)


def year_to_date_individuals(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the exact daily running count of distinct individuals served in the fiscal year."""
    tables = ReportTables(spark, data_dir, options).staged(history=False)
    return year_to_date.running_individuals(tables)


def approx_individuals_served(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a sketch per centre and month, and use them to estimate year-to-date individuals."""
    summaries = year_to_date.build_monthly_summaries(
        ReportTables(spark, data_dir, options)
    )
    published = publish_tables(
        {"visit_summaries": summaries}, Folder.for_output(spark, output_dir)
    )
    return year_to_date.estimate_individuals(published["visit_summaries"])


def target_attainment(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare year-to-date volumes with the yearly targets agreed with the funder."""
    return targets.attainment(ReportTables(spark, data_dir, options).staged())


def average_assessment_wait(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the average assessment wait as the funder defines it, per fiscal year and centre."""
    return indicators.average_assessment_wait(ReportTables(spark, data_dir, options))


def average_group_size(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the average group session size as the funder defines it, per quarter."""
    return indicators.average_group_size(ReportTables(spark, data_dir, options))


def combined_meals(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return meals per month and service, counting two side dishes as one meal."""
    return indicators.combined_meals(ReportTables(spark, data_dir, options))


def department_rollup(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return yearly statistics by service, with department subtotals and a grand total."""
    tables = ReportTables(spark, data_dir, options).staged(census=False)
    return indicators.department_rollup(tables)


def waitlist_ageing(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize wait times for participants still waiting at each quarter end."""
    return waits.summarize_open_waits(ReportTables(spark, data_dir, options))


def approx_wait_percentiles(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the median and 90th percentile of finished waits, per centre and fiscal year."""
    return waits.summarize_finished_waits(ReportTables(spark, data_dir, options))


def worker_caseload(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the average and peak daily caseload of each case worker, per month."""
    return caseload.worker_caseload(ReportTables(spark, data_dir, options))


def caseload_projection(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Project enrollments per centre and status for twelve months from last year's transitions."""
    return caseload.project_caseload(ReportTables(spark, data_dir, options))


def year_end_forecast(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    steepest_growth: float = forecast.MAX_MONTHLY_GROWTH,
) -> DataFrame:
    """Forecast each centre's monthly visits to fiscal year end, and log the holdout error."""
    tables = ReportTables(spark, data_dir, options)
    forecasts = stage(forecast.forecast_visits(tables, steepest_growth))
    forecast.report_errors(forecasts)
    return forecasts


def client_year_summary(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize active and waiting days, visits, hours and visit rank per client fiscal year."""
    return clients.summarize_client_years(ReportTables(spark, data_dir, options))


def shared_clients(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the individuals shared by each pair of centres, per fiscal year."""
    return clients.shared_clients(ReportTables(spark, data_dir, options))


def referral_outcomes(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize each quarter's referrals by outcome: admitted, refused, withdrawn or open."""
    return pathways.referral_outcomes(ReportTables(spark, data_dir, options))


def length_of_stay_curve(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the survival curve of each centre's stays, by days since admission."""
    return pathways.length_of_stay_curve(ReportTables(spark, data_dir, options))


def readmissions(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return, per discharge, whether the participant is still in care and their next admission."""
    return pathways.readmissions(ReportTables(spark, data_dir, options))


def idle_enrollments(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    idle_limit: int = pathways.IDLE_DAYS,
) -> DataFrame:
    """Return active enrollments with no recent visit, as candidates for closure."""
    return pathways.idle_enrollments(ReportTables(spark, data_dir, options), idle_limit)
