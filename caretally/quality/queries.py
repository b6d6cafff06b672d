"""Entry points for the data quality jobs. They never modify inputs or fail on a finding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caretally.columns import ENTERED_AT
from caretally.operators.joins import union_all
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.quality import (
    audit_trail,
    consistency,
    faults,
    overstatements,
    visit_matching,
)
from caretally.quality.export_files import profile_export_files
from caretally.sources.csv_files import write_csv
from caretally.sources.folders import Folder
from caretally.sources.parquet import publish_tables, read_table, stage
from caretally.sources.schemas import ACTIVITIES, SERVICES, TableSchema
from caretally.tables.report_tables import ReportTables


def screen_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schemas: Sequence[TableSchema] = (SERVICES, ACTIVITIES),
) -> DataFrame:
    """Check each file of the large exports for missing or all-null columns and write the result."""
    findings = union_all(
        profile_export_files(spark, data_dir, schema) for schema in schemas
    )
    published = publish_tables(
        {"screened_files": findings}, Folder.for_output(spark, output_dir)
    )
    return published["screened_files"]


def input_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the exports, write the invalid rows for review and return their violations."""
    output = Folder.for_output(spark, output_dir) / "input_faults"
    invalid_rows = faults.find_invalid_rows(ReportTables(spark, data_dir))
    return faults.list_violations(publish_tables(invalid_rows, output))


def activity_audit_trail(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each activity's contributions to the reported figures, or its exclusion reason."""
    audit_df = audit_trail.trace_activities(ReportTables(spark, data_dir, options))
    published = publish_tables(
        {"activity_audit_trail": audit_df}, Folder.for_output(spark, output_dir)
    )
    return published["activity_audit_trail"]


def submission_edit_checks(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the funder's consistency checks between statistics and write the failures as CSV."""
    checks = stage(consistency.run_edit_checks(ReportTables(spark, data_dir, options)))
    with Folder.for_output(spark, output_dir).publishing() as staging_dir:
        write_csv(
            checks.filter("NOT passed"), (staging_dir / "failed_edit_checks").path
        )
    return checks


def overstated_figures(
    spark: SparkSession,
    data_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the counted items that the funder's definitions exclude and return a summary."""
    tables = ReportTables(spark, data_dir, options).staged(census=False)
    items = stage(overstatements.find_review_items(tables))
    flagged_items = items.filter(overstatements.FLAGGED).drop(overstatements.FLAGGED)
    with Folder.for_output(spark, output_dir).publishing() as staging_dir:
        write_csv(flagged_items, (staging_dir / "overstated_items").path)
    return overstatements.summarize_overstatements(items)


def unlisted_accounts(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the reported (centre, account) pairs that are missing from the funder's code table."""
    return consistency.unlisted_accounts(
        ReportTables(spark, data_dir, options).staged()
    )


def unreported_statistics(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return, per quarter, the statistics listed for a centre that have no records."""
    return consistency.unreported_statistics(
        ReportTables(spark, data_dir, options).staged()
    )


def individuals_overcount(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count individuals reported under multiple accounts of one statistic in a fiscal year."""
    tables = ReportTables(spark, data_dir, options).staged(history=False)
    return consistency.individuals_overcount(tables)


def counting_rule_comparison(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the three counting rules for individuals served, to help a provider choose one."""
    return consistency.compare_counting_rules(ReportTables(spark, data_dir, options))


def visits_outside_enrollment(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return visits without an active enrollment, which the default counting rule excludes."""
    return visit_matching.visits_outside_enrollment(
        ReportTables(spark, data_dir, options)
    )


def first_visit_after_admission(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each admission's first visit, for exports with unreliable first contact dates."""
    return visit_matching.first_visit_after_admission(
        ReportTables(spark, data_dir, options)
    )


def late_entry_restatement(
    spark: SparkSession, data_dir: str, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure how late-arriving data changed each quarter's visit and individual counts."""
    activities = read_table(spark, data_dir, ACTIVITIES.requiring(ENTERED_AT))
    tables = ReportTables(spark, data_dir, options, activities=activities)
    return visit_matching.late_entry_restatement(tables)
