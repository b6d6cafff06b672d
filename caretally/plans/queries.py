"""Entry points for the report jobs that run on a data directory.

Each job writes to ``output_dir``, overwrites its previous output, and returns the written data or
its control totals. If ``output_dir`` is omitted, the job does a trial run in a scratch directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.grains import BY_CENTRE, BY_SERVICE
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.plans.submission import write_submission
from caretally.sources.folders import Folder
from caretally.tables.report_tables import ReportTables


def quarterly_submission(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
    quarter_ends: Sequence[date] | None = None,
) -> DataFrame:
    """Write quarterly year-to-date totals, individual counts and waitlist snapshots."""
    tables = ReportTables(spark, data_dir, options).staged()
    output = Folder.for_output(spark, output_dir) / "quarterly_submission"
    return write_submission(tables, output, quarter_ends)
