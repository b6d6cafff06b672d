"""Loads CSV files that are already in the standard format into a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.accounts import MISSING
from caretally.sources.csv_files import read_csv_table
from caretally.sources.folders import Folder
from caretally.sources.parquet import publish_tables
from caretally.sources.schemas import EXPORTS, STATISTICAL_CODES


def load_exports(
    spark: SparkSession, csv_dir: str, output: Folder
) -> dict[str, DataFrame]:
    """Load the four ``<name>.csv`` exports into typed tables and return them.

    A record that does not match its schema fails the job and leaves existing tables unchanged.
    """
    exports = {
        schema.name: read_csv_table(spark, csv_dir, schema) for schema in EXPORTS
    }
    return publish_tables(exports, output)


def load_code_list(spark: SparkSession, csv_dir: str, output: Folder) -> DataFrame:
    """Overwrite the stored code table with a new version of the funder's list, and return it.

    The list is maintained manually, so fields are trimmed of spaces and tabs, and values that
    are then empty or ``NA`` become null.
    """
    raw_df = read_csv_table(spark, csv_dir, STATISTICAL_CODES)
    trimmed = {name: F.btrim(name, F.lit(" \t")) for name in raw_df.columns}
    codes = raw_df.withColumns(
        {name: F.when(~text.isin("", MISSING), text) for name, text in trimmed.items()}
    )
    name = STATISTICAL_CODES.name
    return publish_tables({name: codes}, output)[name]
