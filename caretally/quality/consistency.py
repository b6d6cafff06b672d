"""Consistency checks between statistics and against the funder's code table."""

from collections.abc import Callable
from dataclasses import replace
from operator import eq, le

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    CENTRE,
    DATE,
    DAYS,
    FISCAL_YEAR,
    MONTH,
    PARTICIPANT,
    QUARTER_END,
    STATISTIC,
    VALUE,
)
from caretally.functions.accounts import (
    MENTAL_HEALTH,
    MISSING,
    SUPPORT,
    sector,
    extract_statistic,
)
from caretally.functions.periods import (
    explode_dates,
    fiscal_year,
    quarter_end,
    quarter_ends_between,
)
from caretally.operators import day_sets
from caretally.operators.grains import BY_CENTRE
from caretally.operators.joins import union_all
from caretally.statistics import individuals
from caretally.statistics.catalogue import daily_values, served_days
from caretally.statistics.episode_counts import organization_admissions
from caretally.tables.history import ACTIVE
from caretally.tables.report_tables import ReportTables

SCOPE = "scope"


def run_edit_checks(tables: ReportTables) -> DataFrame:
    """Evaluate the funder's three consistency rules per fiscal year and centre or sector.

    ``centre_within_organization``: a centre serves no more individuals than its sector.
    ``admissions_cover_served``: a sector serves no more individuals than it admitted.
    ``needs_add_up``: a centre's counts by special need sum to its count of individuals visited.
    """
    options, centre = tables.options, F.col(CENTRE)
    visited_tables = tables.under(replace(options, fc_455_version="verB")).staged()
    enrolled_tables = tables.under(
        replace(options, fc_455_version="verA"),
        census=visited_tables.census,
        visit_days=visited_tables.visit_days,
    )
    account_sector = F.when(F.substring(ACCOUNT, 5, 2) == SUPPORT, SUPPORT).otherwise(
        MENTAL_HEALTH
    )

    def count_individuals(
        served: DataFrame, scope: Column, *distinct_cols: str
    ) -> DataFrame:
        return (
            day_sets.between(served, options.census_start, options.report_date)
            .groupBy(fiscal_year(MONTH).alias(FISCAL_YEAR), scope.alias(SCOPE))
            .agg(F.count_distinct(PARTICIPANT, *distinct_cols).alias(VALUE))
        )

    centre_counts = count_individuals(
        individuals.get_individuals_served(enrolled_tables, [BY_CENTRE]), centre
    )
    sector_counts = count_individuals(
        individuals.get_organization_individuals_served(enrolled_tables), account_sector
    )
    admission_counts = (
        organization_admissions(visited_tables)
        .filter(F.col(DATE).between(options.census_start, options.report_date))
        .groupBy(fiscal_year(DATE).alias(FISCAL_YEAR), account_sector.alias(SCOPE))
        .agg(F.sum(VALUE).cast("bigint").alias(VALUE))
    )
    reports_needs = visited_tables.centres.reporting("955")
    has_code = ~F.col(ACCOUNT).endswith(MISSING)
    visited_counts = count_individuals(
        individuals.get_individuals_served(visited_tables, [BY_CENTRE]).filter(
            reports_needs
        ),
        centre,
    )
    need_counts = count_individuals(
        individuals.get_individuals_served_by_need(visited_tables, [BY_CENTRE]).filter(
            has_code
        ),
        centre,
        ACCOUNT,
    )
    return union_all(
        [
            _compare_figures(
                "centre_within_organization",
                centre_counts,
                le,
                sector_counts,
                scope_of=sector,
            ),
            _compare_figures(
                "admissions_cover_served", sector_counts, le, admission_counts
            ),
            _compare_figures("needs_add_up", visited_counts, eq, need_counts),
        ]
    )


def unlisted_accounts(tables: ReportTables) -> DataFrame:
    """Summarize the reported (centre, account) pairs that are missing from the code table."""
    values = daily_values(tables, BY_CENTRE).withColumns(
        {"records": F.lit(1), "first_date": F.col(DATE), "last_date": F.col(DATE)}
    )
    served = served_days(tables, BY_CENTRE).withColumns(
        {
            "records": F.bit_count(DAYS),
            "first_date": day_sets.earliest_date(),
            "last_date": day_sets.latest_date(),
        }
    )
    return (
        union_all([values, served])
        .groupBy(CENTRE, ACCOUNT)
        .agg(
            F.sum("records").alias("row_count"),
            F.sum(VALUE).alias("value_total"),
            F.count_distinct(PARTICIPANT).alias("individuals"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(tables.codes, [CENTRE, ACCOUNT], "left_anti")
    )


def unreported_statistics(tables: ReportTables) -> DataFrame:
    """Return, per quarter, the statistics listed for a centre that have no records.

    ``last_reported`` is the latest earlier quarter in the census period that has records. It
    distinguishes a statistic that stopped being reported, which often indicates a gap in an
    export, from one that was never reported.
    """
    options = tables.options
    served = served_days(tables, BY_CENTRE).withColumnRenamed(MONTH, DATE)
    reported = (
        union_all([daily_values(tables, BY_CENTRE), served])
        .select(quarter_end(DATE).alias(QUARTER_END), CENTRE, extract_statistic())
        .distinct()
        .withColumn("reported", F.col(QUARTER_END))
    )
    quarter_ends = quarter_ends_between(options.census_start, options.report_date)
    window = Window.partitionBy(CENTRE, STATISTIC).orderBy(QUARTER_END)
    return (
        tables.codes.select(
            explode_dates(quarter_ends).alias(QUARTER_END), CENTRE, extract_statistic()
        )
        .distinct()
        .join(reported, [QUARTER_END, CENTRE, STATISTIC], "left")
        .withColumn("last_reported", F.max("reported").over(window))
        .filter("reported IS NULL")
        .drop("reported")
    )


def individuals_overcount(tables: ReportTables) -> DataFrame:
    """Compare each statistic's distinct count of individuals with the sum over its accounts.

    A participant who changes age band between quarters, has two needs or is served in both
    sectors is counted under multiple accounts in the same fiscal year.
    """
    options = tables.options
    return (
        day_sets.between(
            served_days(tables, BY_CENTRE), options.census_start, options.report_date
        )
        .groupBy(
            fiscal_year(MONTH).alias(FISCAL_YEAR),
            CENTRE,
            extract_statistic(),
            PARTICIPANT,
        )
        .agg(F.count_distinct(ACCOUNT).alias("accounts"))
        .groupBy(FISCAL_YEAR, CENTRE, STATISTIC)
        .agg(
            F.count("*").alias("individuals"),
            F.sum("accounts").alias("sum_of_accounts"),
            F.count_if(F.col("accounts") > 1).alias("counted_more_than_once"),
        )
    )


def compare_counting_rules(tables: ReportTables) -> DataFrame:
    """Count individuals served under each ``fc_455_version``, per fiscal year and centre.

    All three versions are computed from one table of each participant's enrolled and visited days.
    """
    options = tables.options

    def filter_reportable(df: DataFrame) -> DataFrame:
        in_period = day_sets.between(df, options.census_start, options.report_date)
        return in_period.filter(tables.centres.reporting("455"))

    monthly_days = day_sets.align_by_key(
        filter_reportable(tables.census_days(ACTIVE)),
        filter_reportable(tables.visit_days),
        [PARTICIPANT, CENTRE],
    )
    enrolled_days = F.col(DAYS)
    visited_days = F.col(day_sets.OTHER_DAYS)
    participant_flags = monthly_days.groupBy(
        fiscal_year(MONTH).alias(FISCAL_YEAR), CENTRE, PARTICIPANT
    ).agg(
        F.bool_or(enrolled_days.bitwiseAND(visited_days) != 0).alias("on_same_day"),
        F.bool_or(visited_days != 0).alias("visited"),
        F.bool_or(enrolled_days != 0).alias("enrolled"),
    )
    visited = F.col("visited")
    enrolled = F.col("enrolled")
    return participant_flags.groupBy(FISCAL_YEAR, CENTRE).agg(
        F.count_if("on_same_day").alias("enrolled_and_visited"),
        F.count_if(visited).alias("visited"),
        F.count_if(enrolled).alias("enrolled"),
        F.count_if(visited & ~enrolled).alias("visited_only"),
        F.count_if(enrolled & ~visited).alias("enrolled_only"),
    )


def _compare_figures(
    rule_name: str,
    left: DataFrame,
    comparator: Callable[[Column, Column], Column],
    right: DataFrame,
    scope_of: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Compare left and right values by fiscal year and scope. Missing right values default to 0."""
    join_keys = [FISCAL_YEAR, "right_scope"]
    left = left.withColumn("right_scope", scope_of(SCOPE)).withColumnRenamed(
        VALUE, "left_value"
    )
    right = right.withColumnsRenamed({SCOPE: "right_scope", VALUE: "right_value"})
    passed = comparator(F.col("left_value"), F.col("right_value")).alias("passed")
    return (
        left.join(right, join_keys, "left")
        .fillna(0, "right_value")
        .select(
            FISCAL_YEAR,
            F.lit(rule_name).alias("rule"),
            SCOPE,
            "left_value",
            "right_value",
            passed,
        )
    )
