"""Averages and subtotals derived from the daily statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    CENTRE,
    DATE,
    FISCAL_YEAR,
    GRAIN,
    MONTH,
    QUARTER_END,
    SERVICE,
    STATISTIC,
    VALUE,
)
from caretally.functions.accounts import extract_statistic
from caretally.functions.aggregates import total
from caretally.functions.periods import fiscal_year, quarter_end
from caretally.operators.grains import BY_CENTRE, BY_SERVICE
from caretally.statistics import contact_counts, episode_counts
from caretally.statistics.catalogue import cumulative_counts
from caretally.tables.report_tables import ReportTables
from caretally.tables.service_list import DEPARTMENT

# Detail-level account code for each meal type.
MEAL_ACCOUNTS = {
    "hot": "248 80 12",
    "frozen": "248 80 14",
    "sides": "248 80 16",
    "unclassified": "248 80 NA",
}
SIDES_PER_MEAL = 2

NO_DEPARTMENT = "Unassigned"


def average_assessment_wait(tables: ReportTables) -> DataFrame:
    """Return days waited for assessment divided by new referrals, per fiscal year and centre."""
    rules = episode_counts.days_waited_for_assessment(), episode_counts.new_referrals()
    return (
        _filter_to_report_date(
            episode_counts.count_episodes(tables, *rules, grains=[BY_CENTRE]), tables
        )
        .groupBy(fiscal_year(DATE).alias(FISCAL_YEAR), CENTRE)
        .agg(
            _sum_by_account_prefix("407").alias("days_waited"),
            _sum_by_account_prefix("489").alias("referrals"),
        )
        .withColumn("average_days", F.try_divide("days_waited", "referrals"))
    )


def average_group_size(tables: ReportTables) -> DataFrame:
    """Return total attendances divided by sessions per quarter, at centre and service grain."""
    rules = (
        contact_counts.group_attendance(tables.options),
        contact_counts.group_sessions(),
    )
    return (
        _filter_to_report_date(contact_counts.count_contacts(tables, *rules), tables)
        .groupBy(GRAIN, quarter_end(DATE).alias(QUARTER_END), CENTRE, SERVICE)
        .agg(
            _sum_by_account_prefix("491").alias("attendances"),
            _sum_by_account_prefix("492").alias("sessions"),
        )
        .withColumn("average_size", F.try_divide("attendances", "sessions"))
    )


def combined_meals(tables: ReportTables) -> DataFrame:
    """Return meal counts by type and the funder's combined total, per month and service."""
    rule = contact_counts.meals_delivered()
    return (
        _filter_to_report_date(
            contact_counts.count_contacts(tables, rule, grains=[BY_SERVICE]), tables
        )
        .groupBy(F.trunc(DATE, "month").alias(MONTH), CENTRE, SERVICE)
        .agg(
            *(
                _sum_by_account_prefix(code).alias(meal_type)
                for meal_type, code in MEAL_ACCOUNTS.items()
            )
        )
        .withColumn(
            "combined", F.col("hot") + F.col("frozen") + F.col("sides") / SIDES_PER_MEAL
        )
    )


def department_rollup(tables: ReportTables) -> DataFrame:
    """Roll up each statistic per fiscal year to service, department and grand total levels.

    A service mapped to several departments is assigned only to the first alphabetically, so that
    every level adds up to the same total.
    """
    departments = tables.mapping.groupBy(CENTRE, SERVICE).agg(
        F.min(DEPARTMENT).alias(DEPARTMENT)
    )
    counts = (
        _filter_to_report_date(cumulative_counts(tables, [BY_SERVICE]), tables)
        .join(departments, [CENTRE, SERVICE], "left")
        .select(
            fiscal_year(DATE).alias(FISCAL_YEAR),
            extract_statistic(),
            F.coalesce(DEPARTMENT, F.lit(NO_DEPARTMENT)).alias(DEPARTMENT),
            CENTRE,
            SERVICE,
            VALUE,
        )
    )
    total_keys = [FISCAL_YEAR, STATISTIC]
    department_keys = [*total_keys, DEPARTMENT]
    service_keys = [*total_keys, DEPARTMENT, CENTRE, SERVICE]
    level = (
        F.when(F.grouping(DEPARTMENT) == 1, "total")
        .when(F.grouping(SERVICE) == 1, "department")
        .otherwise("service")
    )
    return (
        counts.groupingSets([service_keys, department_keys, total_keys], *service_keys)
        .agg(level.alias("level"), F.sum(VALUE).alias(VALUE))
        .select(*total_keys, "level", DEPARTMENT, CENTRE, SERVICE, VALUE)
    )


def _filter_to_report_date(counts: DataFrame, tables: ReportTables) -> DataFrame:
    return counts.filter(F.col(DATE) <= tables.options.report_date)


def _sum_by_account_prefix(prefix: str) -> Column:
    return total(F.when(F.col(ACCOUNT).startswith(prefix), F.col(VALUE)))
