"""Parquet table I/O. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretally.columns import MONTH, ROW_SEQ
from caretally.concurrency import run_concurrently
from caretally.sources.absent_columns import find_suspect_files
from caretally.sources.folders import Folder
from caretally.sources.footers import FILE, PROBLEM, list_files, read_columns
from caretally.sources.layouts import METADATA, read_by_layout, stored_type
from caretally.sources.partitioned import COMPRESSION, write_partitioned
from caretally.sources.positions import with_export_position
from caretally.sources.schemas import TableSchema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    unchecked: DataFrame | None = None,
    **lineage: Column,
) -> DataFrame:
    """Read an input table with its declared schema, failing if any file lacks a required column.

    Every declared column is read from every file, so an optional column is null only for files that
    lack it, and its physical type may vary by file. If ``row_seq`` is missing, rows are numbered by
    their position in the export. Incremental jobs can pass ``unchecked`` to validate only the files
    they have not read before. ``lineage`` adds columns derived from ``_metadata``.
    """
    path = table_path(data_dir, schema.name)
    rows = open_checked(
        spark, path, schema, merge=schema.keeps_extras, unchecked=unchecked
    )
    source_columns = rows.columns
    missing_ddl = [
        f"{name} {sql_type}"
        for name, sql_type in schema.types.items()
        if name not in source_columns
    ]
    if missing_ddl and METADATA not in source_columns:
        rows = spark.read.schema(
            ", ".join([rows.schema.toDDL(), *missing_ddl])
        ).parquet(path)
    rows = rows.withColumns(lineage)
    if ROW_SEQ in schema.types and ROW_SEQ not in source_columns:
        rows = with_export_position(rows)
    elif ROW_SEQ in schema.types:
        missing_seq_error = F.raise_error(
            f"{schema.name} has {ROW_SEQ} in only some of its rows"
        )
        rows = rows.withColumn(ROW_SEQ, F.coalesce(ROW_SEQ, missing_seq_error))
    return schema.conform(rows.drop(METADATA), *lineage)


def open_checked(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    *,
    merge: bool = False,
    renamed: Mapping[str, str] | None = None,
    unchecked: DataFrame | None = None,
) -> DataFrame:
    """Read raw Parquet files after validating that each has all required columns.

    ``MissingColumnError`` reports the table, the missing columns and the first invalid file. Column
    matching is case-insensitive, and ``renamed`` maps source column names to standard names. With
    ``merge``, the schema is merged across all files instead of inferred from one. Files that
    disagree on a declared column's type are read separately for each layout.
    """
    column_mapping = {name: name for name in schema.types}
    column_mapping |= {raw.lower(): name for raw, name in (renamed or {}).items()}
    rows = spark.read.parquet(path)
    # Keep the file listing in the JVM; only its length and first entry are fetched.
    files = rows._jdf.inputFiles()
    if len(files) > 1:
        partition_columns = [name for name in schema.types if f"/{name}=" in files[0]]
        file_schema = replace(schema, optional=(*schema.optional, *partition_columns))
        unchecked = list_files(spark, path) if unchecked is None else unchecked
        if not _validate_footers(
            unchecked, path, rows.schema, file_schema, column_mapping
        ):
            rows = read_by_layout(
                spark, path, _get_declared_types(schema, column_mapping), merge
            )
        elif merge:
            rows = spark.read.parquet(path, mergeSchema=True)
    rows = rows.withColumnsRenamed(
        {
            raw: name
            for raw in rows.columns
            if (name := column_mapping.get(raw.lower(), raw)) != raw
        }
    )
    schema.require_columns(rows.columns, files[0])
    return rows


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table and read it back. To overwrite a table, write to a staging directory."""
    path = table_path(data_dir, name)
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_by_month(rows: DataFrame, data_dir: str, name: str, day: str) -> None:
    """Write a new table partitioned by the ``month`` of a date column, without a shuffle."""
    path = table_path(data_dir, name)
    monthly_df = rows.withColumn(MONTH, F.trunc(day, "month"))
    write_partitioned(monthly_df, path, MONTH)
    if not Folder(rows.sparkSession, path).names():
        # Write an empty file so readers can still infer the schema of an empty table.
        monthly_df.limit(0).write.parquet(path, mode="append")


def find_parts_with_keys(table: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the part files, as ``month=<date>/<file>``, that contain any of the given keys.

    ``table`` must be a plain scan of a month-partitioned table. Only the key columns are read, and
    only the file names are collected to the driver.
    """
    key_files_df = table.select(*keys_df.columns, MONTH, f"{METADATA}.file_name")
    matched_df = (
        key_files_df.join(keys_df, keys_df.columns, "left_semi")
        .select(MONTH, "file_name")
        .distinct()
    )
    return [f"{MONTH}={month}/{file}" for month, file in matched_df.collect()]


def replace_months(
    rows: DataFrame, data_dir: str, name: str, day: str, parts: Collection[str]
) -> None:
    """Replace the given part files of a month-partitioned table with ``rows``.

    All other part files are left unchanged. A partition may end up empty.
    """
    with Folder(rows.sparkSession, table_path(data_dir, name)).publishing(
        only=parts
    ) as staging_dir:
        monthly_df = rows.withColumn(MONTH, F.trunc(day, "month"))
        write_partitioned(monthly_df, staging_dir.path, MONTH, mode="append")
        for empty_partition in {part.partition("/")[0] for part in parts}.difference(
            staging_dir.names()
        ):
            rows.limit(0).write.parquet((staging_dir / empty_partition).path)


def publish_tables(
    tables: Mapping[str, DataFrame],
    output_dir: Folder,
    rejecting: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Write tables, replacing any previous versions, and read them back.

    Rows that match their table's condition in ``rejecting`` go to ``<name>_rejected`` instead.
    Each table is computed only once.
    """
    spark, rejecting = output_dir.spark, rejecting or {}
    with output_dir.publishing() as staging_dir:

        def write(name: str) -> None:
            if name in rejecting:
                _write_valid_and_rejected(
                    tables[name], rejecting[name], staging_dir, name
                )
            else:
                write_table(tables[name], staging_dir.path, name)

        run_concurrently(spark, write, tables)
    written_tables = {
        **tables,
        **{f"{name}_rejected": tables[name] for name in rejecting},
    }
    return {
        name: spark.read.schema(df.schema).parquet(table_path(output_dir.path, name))
        for name, df in written_tables.items()
    }


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage for reuse by several query plans.

    Unlike a cache, the copy survives executor loss, and readers get column pruning, filter
    pushdown and accurate size statistics for join planning.
    """
    return write_table(rows, Folder.scratch(rows.sparkSession).path, "staged")


def _get_declared_types(
    schema: TableSchema, column_mapping: Mapping[str, str]
) -> dict[str, str]:
    return {
        raw: schema.types[name]
        for raw, name in column_mapping.items()
        if name in schema.types
    }


def _validate_footers(
    files: DataFrame,
    path: str,
    inferred_schema: StructType,
    schema: TableSchema,
    column_mapping: Mapping[str, str],
) -> bool:
    """Validate each file's required columns and return whether one scan can read all files.

    All footers are read in one job. If Arrow cannot open a file, fall back to a single Spark scan.
    """
    spark = files.sparkSession

    def standardize_name(name: str) -> str:
        return column_mapping.get(name.lower(), name.lower())

    def validate_file(file: str, columns: Collection[str] | None = None) -> None:
        names = columns or spark.read.parquet(file).columns
        schema.require_columns([standardize_name(name) for name in names], file)

    def has_column(column: str) -> Column:
        aliases = [raw for raw, name in column_mapping.items() if name == column]
        return F.arrays_overlap(F.map_keys("columns"), F.lit(aliases))

    inferred_types = {
        field.name.lower(): field.dataType.simpleString() for field in inferred_schema
    }
    type_checks = (
        F.coalesce(
            stored_type(raw) == inferred_types.get(raw, declared_type), F.lit(True)
        )
        for raw, declared_type in _get_declared_types(schema, column_mapping).items()
    )
    is_complete = reduce(and_, map(has_column, schema.required), F.isnull(PROBLEM))
    suspect_df = read_columns(files).filter(~reduce(and_, type_checks, is_complete))
    first_suspect = suspect_df.orderBy(is_complete, F.isnotnull(PROBLEM), FILE).first()
    if first_suspect is None:
        return True
    validate_file(first_suspect.file, first_suspect.columns)
    if first_suspect.problem is None:
        return False
    required_fields = [
        field
        for field in inferred_schema
        if standardize_name(field.name) in schema.required
    ]
    for file in find_suspect_files(spark, path, required_fields):
        validate_file(file)
    return True


def _write_valid_and_rejected(
    rows: DataFrame, is_rejected: Column, staging_dir: Folder, name: str
) -> None:
    """Write valid and rejected rows as two partitions, then make each a table, even if empty."""
    partitioned_dir = staging_dir / f"_{name}"
    flagged_df = rows.withColumn("rejected", is_rejected.eqNullSafe(True))
    flagged_df.write.partitionBy("rejected").parquet(
        partitioned_dir.path, compression=COMPRESSION
    )
    for table, partition_value in {name: "false", f"{name}_rejected": "true"}.items():
        partition_dir = partitioned_dir / f"rejected={partition_value}"
        if partition_dir.exists():
            partition_dir.move_to(
                Folder(staging_dir.spark, table_path(staging_dir.path, table))
            )
        else:
            write_table(rows.limit(0), staging_dir.path, table)
