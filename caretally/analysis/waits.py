"""Wait time statistics for assessment and service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    CENTRE,
    FISCAL_YEAR,
    PARTICIPANT,
    QUARTER_END,
    STATUS,
    STATUS_START,
)
from caretally.functions.periods import explode_dates, fiscal_year, quarter_ends_between
from caretally.operators.overlaps import END, last_range_value
from caretally.tables.census import FIRST_DAY, LAST_DAY
from caretally.tables.episodes import (
    EPISODE_END,
    STATUS_SPAN,
    days_waited,
    merge_spells,
)
from caretally.tables.history import WAITING_STATUSES
from caretally.tables.report_tables import ReportTables

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def summarize_open_waits(tables: ReportTables) -> DataFrame:
    """Summarize the waits still open at each quarter end, using each participant's longest wait.

    The median is exact. Spark keeps one counter per distinct value, and waits are whole days,
    so the aggregation state does not grow with the number of participants.
    """
    quarter_ends = quarter_ends_between(
        tables.options.census_start, tables.options.report_date
    )
    return (
        tables.census.filter(F.col(STATUS).isin(*WAITING_STATUSES))
        .withColumn(QUARTER_END, explode_dates(quarter_ends))
        .filter(F.col(QUARTER_END).between(F.col(FIRST_DAY), F.col(LAST_DAY)))
        .groupBy(QUARTER_END, CENTRE, STATUS, PARTICIPANT)
        .agg(F.max(F.datediff(QUARTER_END, STATUS_START)).cast("double").alias("wait"))
        .groupBy(QUARTER_END, CENTRE, STATUS)
        .agg(
            F.count("*").alias("individuals"),
            F.avg("wait").alias("mean_days"),
            F.median("wait").alias("median_days"),
            F.max("wait").alias("longest_days"),
        )
    )


def summarize_finished_waits(tables: ReportTables) -> DataFrame:
    """Return the count, approximate median and 90th percentile, and maximum of finished waits."""
    measures = {EPISODE_END: last_range_value(END), "wait": days_waited()}
    spells = tables.spells_in(*WAITING_STATUSES)
    episodes = merge_spells(tables, spells, STATUS_SPAN, [CENTRE, STATUS], measures)
    percentiles = F.percentile_approx("wait", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        episodes.filter(
            F.isnotnull("wait") & (F.col(EPISODE_END) <= tables.options.report_date)
        )
        .groupBy(fiscal_year(EPISODE_END).alias(FISCAL_YEAR), CENTRE, STATUS)
        .agg(
            F.count("*").alias("waits"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
            F.max("wait").alias("longest_days"),
        )
    )
