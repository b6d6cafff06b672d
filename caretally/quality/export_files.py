"""Check each file of a multi-file export for missing or all-null columns.

Export schemas drift. A missing required column fails a report run, while a file with an all-null
status column silently contributes no rows. Both cases are detected from the Parquet footers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.columns import ENTERED_AT, MONTH
from caretally.sources.footers import FILE, PROBLEM, list_files, read_fill_stats
from caretally.sources.parquet import table_path
from caretally.sources.schemas import TableSchema


def profile_export_files(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    """Return one row per export file and schema column, with its ``state`` and row counts.

    The state is ``absent_required``, ``absent_optional``, ``empty`` (no non-null values) or
    ``filled``. If the file cannot be read, the state is ``unreadable`` and ``problem`` holds the
    error. A file is usable if it is readable and has every required column. ``month`` is the month
    of the file's earliest entry.
    """
    column = F.col("column_name")
    non_null_count = F.try_element_at("filled", F.col("column_name"))
    state = (
        F.when(F.isnotnull(PROBLEM), "unreadable")
        .when(non_null_count.isNull() & column.isin(schema.required), "absent_required")
        .when(non_null_count.isNull(), "absent_optional")
        .when(non_null_count == 0, "empty")
        .otherwise("filled")
    )
    missing_required = F.array_except(F.lit(schema.required), F.map_keys("filled"))
    return (
        read_fill_stats(
            list_files(spark, table_path(data_dir, schema.name)), dated_by=ENTERED_AT
        )
        .withColumn("column_name", F.explode(F.lit(list(schema.types))))
        .select(
            F.lit(schema.name).alias("table_name"),
            MONTH,
            column,
            state.alias("state"),
            "row_count",
            F.coalesce(non_null_count, F.lit(0)).alias("filled_count"),
            F.array_size(missing_required).eqNullSafe(0).alias("file_usable"),
            FILE,
            PROBLEM,
        )
    )
