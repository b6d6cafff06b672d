"""Running totals within the fiscal year."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    ACTIVITY_DATE,
    CENTRE,
    DATE,
    DAYS,
    FISCAL_YEAR,
    GRAIN,
    MONTH,
    PARTICIPANT,
    VALUE,
)
from caretally.functions.periods import (
    fiscal_year,
    fiscal_year_end,
    months_left_in_fiscal_year,
)
from caretally.operators import day_sets
from caretally.operators.grains import BY_CENTRE, BY_ORGANIZATION, explode_grains
from caretally.statistics.catalogue import cumulative_counts, served_days
from caretally.statistics.headcounts import resident_days
from caretally.tables.report_tables import ReportTables

# Each HyperLogLog sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def running_totals(tables: ReportTables) -> DataFrame:
    """Return the daily and fiscal year-to-date value of each cumulative statistic."""
    report_date = tables.options.report_date
    daily = (
        cumulative_counts(tables, [BY_CENTRE])
        .unionByName(resident_days(tables, [BY_CENTRE]))
        .filter(F.col(DATE) <= report_date)
        .groupBy(DATE, CENTRE, ACCOUNT)
        .agg(F.sum(VALUE).alias("day_value"))
    )
    return _with_running_total(daily, "day_value", report_date)


def running_individuals(tables: ReportTables) -> DataFrame:
    """Return exact daily and fiscal year-to-date counts of distinct individuals served.

    Each participant counts as new on their first service date of the year. The running distinct
    count is the cumulative sum of new participants, so no set of ids is carried across days.
    """
    report_date = tables.options.report_date
    to_date_mask = day_sets.days_through(F.lit(report_date))
    served = day_sets.restrict_days(served_days(tables, BY_CENTRE), to_date_mask)
    participant_year_window = Window.partitionBy(
        PARTICIPANT, CENTRE, ACCOUNT, fiscal_year(MONTH)
    )
    is_first_month = F.col(MONTH) == F.min(MONTH).over(participant_year_window)
    participant_months = day_sets.union_by_key(
        served, [PARTICIPANT, CENTRE, ACCOUNT]
    ).withColumn(
        "first_day", F.when(is_first_month, day_sets.only_earliest_day()).otherwise(0)
    )
    daily = day_sets.count_per_date(
        participant_months,
        [CENTRE, ACCOUNT],
        day_individuals=DAYS,
        new_individuals="first_day",
    )
    return _with_running_total(daily, "new_individuals", report_date)


def build_monthly_summaries(tables: ReportTables) -> DataFrame:
    """Return the visit count and a HyperLogLog sketch of participants per centre and month."""
    return (
        tables.visits.filter(F.col(ACTIVITY_DATE) <= tables.options.report_date)
        .groupBy(F.trunc(ACTIVITY_DATE, "month").alias(MONTH), CENTRE)
        .agg(
            F.count("*").alias("visits"),
            # Hash the id first, because the sketch would otherwise skip empty ids.
            F.hll_sketch_agg(F.xxhash64(PARTICIPANT), SKETCH_PRECISION).alias("people"),
        )
    )


def estimate_individuals(summaries: DataFrame) -> DataFrame:
    """Merge summaries into year-to-date visits and estimated individuals, by centre and overall."""
    month_offsets = F.sequence(F.lit(0), months_left_in_fiscal_year(MONTH))
    return (
        explode_grains(summaries, [BY_CENTRE, BY_ORGANIZATION])
        .withColumn("later", F.explode(month_offsets))
        .groupBy(GRAIN, F.add_months(MONTH, "later").alias(MONTH), CENTRE)
        .agg(
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("individuals"),
            F.bool_or(F.col("later") == 0).alias("has_own_visits"),
        )
        .filter("has_own_visits")
        .drop("has_own_visits")
    )


def _with_running_total(
    daily: DataFrame, measure_column: str, report_date: date
) -> DataFrame:
    """Add a measure's running total and forward-fill it over missing dates, with zero measures.

    ``daily`` has one row per date, centre and account, so a window partition has at most 366 rows.
    """
    measures = [name for name in daily.columns if name not in (DATE, CENTRE, ACCOUNT)]
    year_window = Window.partitionBy(FISCAL_YEAR, CENTRE, ACCOUNT).orderBy(DATE)
    fill_end_date = F.least(
        F.date_sub(F.lead(DATE).over(year_window), 1),
        fiscal_year_end(FISCAL_YEAR),
        F.lit(report_date),
    )
    is_original_row = F.col("later") == 0
    return (
        daily.withColumn(FISCAL_YEAR, fiscal_year(DATE))
        .withColumns(
            {
                "year_to_date": F.sum(measure_column).over(year_window),
                "holds_until": fill_end_date,
            }
        )
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.datediff("holds_until", DATE)))
        )
        .select(
            FISCAL_YEAR,
            F.date_add(DATE, "later").alias(DATE),
            CENTRE,
            ACCOUNT,
            *(
                F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
            "year_to_date",
        )
    )
