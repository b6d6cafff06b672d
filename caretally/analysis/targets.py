"""Attainment of the yearly volume targets agreed with the funder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.analysis.indicators import MEAL_ACCOUNTS, SIDES_PER_MEAL
from caretally.columns import (
    ACCOUNT,
    CENTRE,
    DATE,
    FISCAL_YEAR,
    MONTH,
    PARTICIPANT,
    ROW_SEQ,
    VALUE,
)
from caretally.functions.periods import fiscal_year, fiscal_year_end, fiscal_year_start
from caretally.operators import day_sets
from caretally.operators.grains import BY_CENTRE
from caretally.operators.joins import join_null_safe, union_all
from caretally.statistics.catalogue import daily_values, served_days
from caretally.tables.report_tables import ReportTables
from caretally.tables.service_list import TARGET_CATEGORY

TARGET_KEYS = [FISCAL_YEAR, CENTRE, TARGET_CATEGORY]


def attainment(tables: ReportTables) -> DataFrame:
    """Return each target's latest value, year-to-date volume and prorated attainment.

    An ``attainment`` of 1 means that the volume is on track for the elapsed share of the year.
    """
    targets = (
        tables.targets.dropna(subset=TARGET_KEYS)
        .groupBy(*TARGET_KEYS)
        .agg(F.max_by("target_value", ROW_SEQ).alias("target_value"))
    )
    year_start = fiscal_year_start(FISCAL_YEAR)
    days_in_year = F.datediff(fiscal_year_end(FISCAL_YEAR), year_start) + 1
    days_elapsed = F.greatest(
        F.datediff(F.lit(tables.options.open_end), year_start), F.lit(0)
    )
    prorated_target = F.col("target_value") * F.col("elapsed_share")
    return (
        targets.join(_compute_actual_volumes(tables), TARGET_KEYS, "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0.0)))
        .withColumn("elapsed_share", F.least(days_elapsed, days_in_year) / days_in_year)
        .withColumn("attainment", F.try_divide("actual", prorated_target))
    )


def _compute_actual_volumes(tables: ReportTables) -> DataFrame:
    """Sum each target's account values and the distinct participant count across its accounts."""
    report_date = F.lit(tables.options.report_date)
    categories = (
        tables.service_list.select(CENTRE, ACCOUNT, TARGET_CATEGORY).dropna().distinct()
    )

    def add_target_keys(df: DataFrame, date_column: str) -> DataFrame:
        with_fiscal_year = df.withColumn(FISCAL_YEAR, fiscal_year(date_column))
        return join_null_safe(with_fiscal_year, categories, [CENTRE, ACCOUNT])

    unit_divisor = F.when(
        F.col(ACCOUNT) == MEAL_ACCOUNTS["sides"], SIDES_PER_MEAL
    ).otherwise(1)
    values = daily_values(tables, BY_CENTRE).filter(F.col(DATE) <= report_date)
    volumes = add_target_keys(values, DATE).withColumn(
        VALUE, F.col(VALUE) / unit_divisor
    )

    served = day_sets.restrict_days(
        served_days(tables, BY_CENTRE), day_sets.days_through(report_date)
    )
    participants = (
        add_target_keys(served, MONTH).select(*TARGET_KEYS, PARTICIPANT).distinct()
    )
    return (
        union_all([volumes, participants.withColumn(VALUE, F.lit(1.0))])
        .groupBy(*TARGET_KEYS)
        .agg(F.sum(VALUE).alias("actual"))
    )
