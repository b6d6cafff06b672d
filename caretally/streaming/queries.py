"""Streaming jobs that ingest new files from the input tables of a data directory.

Each call processes the files added since the last call with the same ``output_dir``, and returns
the stored register table. The report date may change between calls. Only one table is streamed:
after a change to the code table or the counting rules, reprocess into a new output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.columns import ROW_SEQ, STATUS_START, WORKER
from caretally.incremental.history import StoredHistory
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.sources.folders import Folder
from caretally.sources.keyed_table import KeyedTable
from caretally.sources.schemas import ACTIVITIES, SERVICES
from caretally.streaming import registers
from caretally.streaming.runner import FileStreamSource
from caretally.tables.contacts import get_completed_contacts
from caretally.tables.history import get_current_spells
from caretally.tables.report_tables import ReportTables


def stream_activity_counts(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each centre's additive daily statistics from new activities."""
    tables = ReportTables(spark, data_dir, options)
    folder = Folder.for_output(spark, output_dir) / "activity_counts"
    folder.pin(options, "fc_450_version", "ir_version")
    source = FileStreamSource(spark, data_dir, ACTIVITIES)
    updates = registers.activity_counts(get_completed_contacts(source.rows), tables)
    return source.catch_up(updates, KeyedTable(folder, registers.COUNT_KEYS))


def stream_attendance_days(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert one attendance record per person, centre and day, keeping the top-ranked contact."""
    tables = ReportTables(spark, data_dir, options)
    folder = Folder.for_output(spark, output_dir) / "attendance_days"
    folder.pin(options, "fc_450_version")
    source = FileStreamSource(spark, data_dir, ACTIVITIES.requiring(ROW_SEQ))
    updates = registers.attendance_days(get_completed_contacts(source.rows), tables)
    return source.catch_up(updates, KeyedTable(folder, registers.ATTENDANCE_KEYS))


def stream_group_sessions(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate attendance rows into a register of group sessions."""
    tables = ReportTables(spark, data_dir, options)
    folder = Folder.for_output(spark, output_dir) / "group_sessions"
    folder.pin(options, "fc_450_version")
    source = FileStreamSource(spark, data_dir, ACTIVITIES.requiring(ROW_SEQ))
    updates = registers.group_sessions(get_completed_contacts(source.rows), tables)
    return source.catch_up(updates, KeyedTable(folder, registers.SESSION_KEYS))


def stream_individuals_served(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join streamed visits with known enrollments to update the yearly register of people served.

    All visit days are retained, so they can still be matched when the report date advances or an
    admission arrives late.
    """
    tables = ReportTables(spark, data_dir, options)
    folder = Folder.for_output(spark, output_dir) / "individuals_served"
    folder.pin(options, "census_start")
    source = FileStreamSource(spark, data_dir, ACTIVITIES)
    updates = registers.get_visit_days_by_year(
        get_completed_contacts(source.rows), tables
    )
    visit_days = source.catch_up(updates, KeyedTable(folder, registers.SERVED_KEYS))
    served_df = registers.individuals_served(
        visit_days, registers.get_enrolled_days_by_year(tables)
    )
    register_table = KeyedTable(folder / "register", registers.SERVED_KEYS)
    register_table.upsert_differences(served_df)
    return register_table.read()


def stream_enrollment_status(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each enrollment's current status and days in status, allowing out-of-order rows.

    All of an enrollment's spells are retained, so a future-dated status takes effect on its
    start date.
    """
    source = FileStreamSource(spark, data_dir, SERVICES.requiring(ROW_SEQ))
    history = StoredHistory(
        Folder.for_output(spark, output_dir) / "enrollment_status", options
    )
    source.drain(source.rows, history.apply, history.folder)
    days_in_status = F.datediff(F.lit(options.report_date), STATUS_START)
    current_spells = get_current_spells(history.read(), options.report_date)
    return current_spells.drop(WORKER).withColumn("days_in_status", days_in_status)
