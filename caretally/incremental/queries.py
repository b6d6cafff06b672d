"""Jobs that incrementally update a stored table from a data folder.

When rerun with the same ``output_dir``, a job resumes after its last completed step and processes
any new or changed data. Rows from replaced or removed files are retracted.
Corrected rows are upserted by ``row_seq``, and input is split into deliveries by ``entered_at``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caretally.columns import ENTERED_AT, ROW_SEQ
from caretally.functions.periods import quarter_start
from caretally.incremental.census import StoredCensus, compute_control_totals
from caretally.incremental.corrections import StoredExports
from caretally.incremental.deliveries import entered_before, iter_pending_deliveries
from caretally.incremental.history import StoredHistory
from caretally.incremental.visit_counts import StoredVisitCounts
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.sources.folders import Folder
from caretally.sources.parquet import read_table
from caretally.sources.schemas import ACTIVITIES, PARTICIPANTS, SERVICES, TableSchema
from caretally.tables.report_tables import ReportTables


def upsert_visit_counts(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the once-a-day and once-a-session statistics from new activity deliveries.

    Deliveries end at the ``cutoffs``, which default to the starts of the report's last two quarters.
    """
    tables = ReportTables(spark, data_dir, options)
    folder = Folder.for_output(spark, output_dir) / "visit_counts"
    counts = StoredVisitCounts(folder, tables.centres, options)
    return _apply_pending_deliveries(data_dir, ACTIVITIES, counts, options, cutoffs)


def merge_service_history(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Merge new status rows into the stored history, closing, shortening or deleting spells.

    Deliveries end at the ``cutoffs``, which default to the starts of the report's last two quarters.
    """
    history = StoredHistory(
        Folder.for_output(spark, output_dir) / "service_history", options
    )
    return _apply_pending_deliveries(data_dir, SERVICES, history, options, cutoffs)


def roll_census_forward(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Advance the stored census to the report date using all available status rows.

    If no census exists yet, it is first backfilled to the end of the previous quarter from the
    status rows entered by then. Returns control totals per date, centre and status.
    """
    census = StoredCensus(Folder.for_output(spark, output_dir) / "daily_census")
    services = read_table(spark, data_dir, SERVICES.requiring(ROW_SEQ, ENTERED_AT))
    tables = ReportTables(spark, data_dir, options, services=services)
    quarter_start_date = quarter_start(options.report_date)
    if not census.exists() and options.census_start < quarter_start_date:
        backfill_options = replace(
            options, report_date=quarter_start_date - timedelta(days=1)
        )
        backfill_services = services.filter(entered_before(quarter_start_date))
        census.advance(tables.under(backfill_options, services=backfill_services))
    census.advance(tables)
    return compute_control_totals(census.read())


def apply_corrected_exports(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Retract, update and restore stored spells and contacts when export files are replaced.

    The first run writes the three tables. Returns the change log of the last run that detected
    changed files.
    """
    store = StoredExports(
        Folder.for_output(spark, output_dir) / "stored_exports", options
    )
    store.follow(data_dir)
    return store.changes()


def _apply_pending_deliveries(
    data_dir: str,
    schema: TableSchema,
    store: StoredHistory | StoredVisitCounts,
    options: ReportOptions,
    cutoffs: Sequence[date] | None,
) -> DataFrame:
    if cutoffs is None:
        cutoffs = [
            quarter_start(options.report_date, -1),
            quarter_start(options.report_date),
        ]
    schema = schema.requiring(ROW_SEQ, ENTERED_AT)
    intake_folder = store.folder / "intakes"
    for delivery in iter_pending_deliveries(
        data_dir, schema, intake_folder, cutoffs, store.last_delivery()
    ):
        store.apply(*delivery)
    return store.read()
