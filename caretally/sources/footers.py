"""List a table's files as a DataFrame and read each file's Parquet footer metadata.

Spark infers one schema for a whole folder and reads a column missing from a file as null. To
distinguish a missing column from an all-null one, executors read the footers with Arrow.
"""

import re
import sys
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from caretally.operators.partitioning import shuffle_partitions

FILE = "file"
PROBLEM = "problem"

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(spark: SparkSession, path: str, *metadata: Column) -> DataFrame:
    """Return one row per ``file`` that Spark would read under a path, without opening any."""
    listing_df = spark.read.format("binaryFile").load(path)
    files_df = listing_df.select(F.col("path").alias(FILE), *metadata)
    return files_df.coalesce(shuffle_partitions(files_df))


def read_columns(files_df: DataFrame) -> DataFrame:
    """Return each file's ``columns`` (lower-case name to SQL type), or its error in ``problem``."""
    return _map_files(files_df, _read_column_types, "columns map<string, string>")


def read_fill_stats(files_df: DataFrame, dated_by: str) -> DataFrame:
    """Return each file's ``row_count`` and its non-null count per column in ``filled``.

    ``month`` is the UTC month of the earliest timestamp in the ``dated_by`` column. Counts come
    from footer statistics where available. An unreadable file has only an error in ``problem``.
    """
    columns_ddl = "month date, row_count bigint, filled map<string, bigint>"
    return _map_files(files_df, partial(_fill, dated_by=dated_by), columns_ddl)


def _map_files(
    files_df: DataFrame, describe: Callable[[pq.ParquetFile], dict], columns_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"{FILE} string, {columns_ddl}, {PROBLEM} string")
    arrow_schema = to_arrow_schema(schema)

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {FILE: file, **_open(file, describe)}
                for file in batch[FILE].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.select(FILE).mapInArrow(describe_batches, schema)


def _open(file: str, describe: Callable[[pq.ParquetFile], dict]) -> dict:
    uri = re.sub(r"^file:/+", "/", re.sub(r"^s3a:", "s3:", file))
    try:
        file_system, path = fs.FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as stream:
            return describe(pq.ParquetFile(stream, coerce_int96_timestamp_unit="us"))
    except (OSError, pa.ArrowException) as error:
        return {PROBLEM: str(error)}


def _read_column_types(file: pq.ParquetFile) -> dict:
    # Spark reads legacy INT96 values as TIMESTAMP, whereas Arrow reports them without a time zone.
    int96_columns = {
        column.path for column in file.schema if column.physical_type == "INT96"
    }
    return {
        "columns": {
            field.name.lower(): (
                "timestamp" if field.name in int96_columns else _to_sql_type(field.type)
            )
            for field in file.schema_arrow
        }
    }


def _to_sql_type(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)


def _fill(file: pq.ParquetFile, dated_by: str) -> dict:
    row_count = file.metadata.num_rows
    non_null_counts = {
        name.lower(): row_count - _count_nulls(file, name)
        for name in file.schema_arrow.names
    }
    return {
        "month": _get_earliest_month(file, dated_by),
        "row_count": row_count,
        "filled": non_null_counts,
    }


def _count_nulls(file: pq.ParquetFile, name: str) -> int:
    leaf_paths = [column.path for column in file.schema]
    if name in leaf_paths:
        row_groups = map(file.metadata.row_group, range(file.num_row_groups))
        column_stats = [
            row_group.column(leaf_paths.index(name)).statistics
            for row_group in row_groups
        ]
        if all(stats is not None and stats.has_null_count for stats in column_stats):
            return sum(stats.null_count for stats in column_stats)
    return sum(batch[name].null_count for batch in file.iter_batches(columns=[name]))


def _get_earliest_month(file: pq.ParquetFile, name: str) -> date | None:
    schema = file.schema_arrow
    if name not in schema.names or not pa.types.is_timestamp(schema.field(name).type):
        return None
    naive_utc_type = pa.timestamp(schema.field(name).type.unit)
    min_timestamps = (
        pc.min(batch[name].cast(naive_utc_type))
        for batch in file.iter_batches(columns=[name])
    )
    min_dates = [
        timestamp.as_py().date() for timestamp in min_timestamps if timestamp.is_valid
    ]
    return min(min_dates).replace(day=1) if min_dates else None
