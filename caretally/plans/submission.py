"""Compute and write the figures submitted to the funder at each quarter end."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    CENTRE,
    DATE,
    MONTH,
    PARTICIPANT,
    QUARTER_END,
    VALUE,
)
from caretally.functions import periods
from caretally.operators.grains import BY_CENTRE
from caretally.sources.folders import Folder
from caretally.statistics.catalogue import daily_values, served_days
from caretally.tables.funding import account_starts_with
from caretally.tables.report_tables import ReportTables

KIND = "kind"
CUMULATIVE = "cumulative"
SNAPSHOT = "snapshot"
INDIVIDUALS = "individuals"


def compute_submission_figures(
    tables: ReportTables, quarter_ends: Sequence[date]
) -> DataFrame:
    """Aggregate figures by quarter end, centre and account, according to the account's kind.

    Volumes are cumulative from 1 April, waitlists are quarter-end snapshots, and individuals are
    counted once per fiscal year. Each participant contributes 1 in their first month served, so
    every quarter's distinct count can be computed as a running sum.
    """
    kind = F.when(account_starts_with("406"), SNAPSHOT).otherwise(CUMULATIVE)
    start_date = periods.fiscal_year_start(
        periods.fiscal_year(F.lit(min(quarter_ends)))
    )
    # The date filter is pushed down to the activity scans. Episodes still need the full history.
    values = (
        daily_values(tables, BY_CENTRE)
        .filter(F.col(DATE).between(start_date, F.lit(max(quarter_ends))))
        .select(DATE, CENTRE, ACCOUNT, kind.alias(KIND), VALUE)
    )
    first_served = (
        served_days(tables, BY_CENTRE)
        .groupBy(PARTICIPANT, CENTRE, ACCOUNT, periods.fiscal_year(MONTH))
        .agg(F.min(MONTH).alias(DATE))
        .select(
            DATE,
            CENTRE,
            ACCOUNT,
            F.lit(INDIVIDUALS).alias(KIND),
            F.lit(1.0).alias(VALUE),
        )
    )

    day, end = F.col(DATE), F.col(QUARTER_END)
    in_period = day.between(periods.fiscal_year_start(periods.fiscal_year(end)), end)
    return (
        values.unionByName(first_served)
        .withColumn(QUARTER_END, periods.explode_dates(quarter_ends))
        .filter(F.when(F.col(KIND) == SNAPSHOT, day == end).otherwise(in_period))
        .groupBy(QUARTER_END, CENTRE, ACCOUNT, KIND)
        .agg(F.sum(VALUE).alias(VALUE))
    )


def write_submission(
    tables: ReportTables, output: Folder, quarter_ends: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite one partition per quarter end and return the written rows.

    Other partitions are left unchanged. Defaults to every quarter that ends between the census
    start and the report date.
    """
    closed_quarters = periods.quarter_ends_between(
        tables.options.census_start, tables.options.report_date
    )
    quarter_ends = (
        closed_quarters if quarter_ends is None else sorted(set(quarter_ends))
    )
    if not quarter_ends or not set(quarter_ends) <= set(closed_quarters):
        raise ValueError(
            f"choose quarter ends from {[str(end) for end in closed_quarters]}"
        )

    figures = compute_submission_figures(tables, quarter_ends)
    partition_dirs = [f"{QUARTER_END}={end}" for end in quarter_ends]
    with output.publishing() as staging_dir:
        figures.write.mode("append").partitionBy(QUARTER_END).parquet(staging_dir.path)
        # A quarter that is now empty must still overwrite its existing partition.
        for name in partition_dirs:
            (staging_dir / name).create()
    reader = tables.spark.read.schema(figures.schema).option("basePath", output.path)
    return reader.parquet(*((output / name).path for name in partition_dirs)).select(
        *figures.columns
    )
