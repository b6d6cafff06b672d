"""Helpers for building small input tables and comparing results. All rows are synthetic."""

import csv
import gzip
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import DataFrame, DataFrameWriter

from caretally.definitions import build_standalone_sql
from caretally.sources import schemas
from caretally.sources.editions import Snapshot
from caretally.sources.folders import Folder

INPUT_SCHEMAS = {
    schema.name: schema
    for schema in (*schemas.EXPORTS, schemas.STATISTICAL_CODES, schemas.FUNDING_TARGETS)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SUPPORT_CENTRE = "72 5 82 20"
CLINIC_CENTRE = "72 5 10 76"
RESIDENCE_CENTRE = "72 5 40 76"
OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)

day = date.fromisoformat


def person(participant="P1", born="1980-06-15", **columns):
    return {
        "participant_id": participant,
        "participant_date_of_birth": born and day(born),
        **columns,
    }


def make_status_row(
    name, start, enrollment="E1", participant="P1", centre=SUPPORT_CENTRE, **columns
):
    return {
        "participant_id": participant,
        "service_enrollment_id": enrollment,
        "service_id": "S1",
        "service_name": "Club",
        "funder_service_code": centre,
        "service_status": name,
        "service_status_start_date": start and day(start),
        "participant_funder_age_group_code": "40",
        "entered_at": OLD_TIMESTAMP,
        **columns,
    }


def make_contact_row(
    contact_date,
    kind="Face-to-face",
    participant="P1",
    centre=SUPPORT_CENTRE,
    **columns,
):
    return {
        "participant_id": participant,
        "service_id": "S1",
        "service_name": "Club",
        "funder_service_code": centre,
        "activity_date": contact_date and day(contact_date),
        "activity_status": "Completed",
        "activity_type": kind,
        "activity_individual_group": "Individual",
        "activity_duration": 30.0,
        "activity_count": 1.0,
        "activity_worker_count": 1.0,
        "participant_funder_age_group_code": "40",
        "entered_at": OLD_TIMESTAMP,
        **columns,
    }


def make_code_rows(centre, *accounts):
    return [
        {
            "funder_service_code": centre,
            "funder_service_name": "COM Club",
            "funder_statistical_account_code": account,
        }
        for account in accounts
    ]


def make_input_table(name, rows):
    """Build an Arrow input table from partial rows; ``row_seq`` defaults to the row position."""
    fields = [
        (column, ARROW_TYPES[sql_type])
        for column, sql_type in INPUT_SCHEMAS[name].types.items()
    ]
    numbered_rows = [
        {"row_seq": position, **row} for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema=pa.schema(fields))


def append_input_file(data_dir, name, rows, without=()):
    """Append a Parquet part file to an input table, dropping the columns in ``without``."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = make_input_table(name, rows).drop_columns(list(without))
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql, data_dir, other_tables=()):
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in [*INPUT_SCHEMAS, *other_tables]:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name, data_dir):
    """Run the named query's SQL definition and return the result as an Arrow table."""
    return run_sql(build_standalone_sql(name), data_dir)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(monkeypatch, owner, step):
    """Inject a failure at ``owner.step`` and assert that the block raises it."""

    def raise_error(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(owner, step, raise_error)
        yield


def get_physical_plan(df: DataFrame):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class RecordedWrite(NamedTuple):
    path: str
    plan: str
    open_files: int


def record_parquet_writes(monkeypatch):
    """Return a list that records every subsequent Parquet write.

    An ``open_files`` of 0 means concurrent writers are disabled, so tasks sort before writing.
    """
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        open_files = writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        writes.append(
            RecordedWrite(path, get_physical_plan(writer._df), int(open_files))
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def read_published_records(spark, output_dir, name):
    """Read all records of the named report file from the current snapshot."""
    (csv_dir,) = Snapshot(Folder(spark, output_dir)).paths(name)
    return read_csv_records(csv_dir)


def read_csv_records(csv_dir):
    """Read all records from a directory of CSV part files, independently of Spark's parser."""
    records = []
    for pattern, opener in {"*.csv": open, "*.csv.gz": gzip.open}.items():
        for part_file in Path(csv_dir).glob(pattern):
            with opener(part_file, "rt", encoding="utf-8", newline="") as file:
                records += csv.DictReader(file)
    return records


def values(df: DataFrame, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    # Sort by floating-point columns last, since sums of doubles differ by rounding error.
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        expected.sort_by(sort_keys).to_pandas(),
        rtol=1e-9,
        atol=1e-9,
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
