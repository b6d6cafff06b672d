"""Ingestion jobs. Each writes tables to ``output_dir``, which can then be used as a data folder."""

from pyspark.sql import DataFrame, SparkSession

from caretally.ingest.profile import profile_columns
from caretally.ingest.raw_exports import (
    STANDARD_LAYOUT,
    RawLayout,
    standardize_exports,
    summarize_repairs,
)
from caretally.ingest.standard_csv import load_code_list, load_exports
from caretally.sources.folders import Folder


def standardize_raw_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: RawLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Convert raw exports to the four standard tables, and count the corrections per column."""
    output = Folder.for_output(spark, output_dir)
    return summarize_repairs(standardize_exports(spark, data_dir, output, layout))


def load_interim_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four standard-format CSV exports into typed tables, and profile their columns."""
    return profile_columns(
        load_exports(spark, data_dir, Folder.for_output(spark, output_dir))
    )


def refresh_statistical_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored code table by the edition in ``statistical_codes.csv``."""
    return load_code_list(spark, data_dir, Folder.for_output(spark, output_dir))
