"""Tests for multi-file exports with schema drift and for large single-file CSV exports."""

import csv
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from caretally.ingest.queries import standardize_raw_exports
from caretally.quality.queries import screen_export_files
from caretally.sources import csv_files, parquet
from caretally.sources.absent_columns import read_sentinel_rows, find_suspect_files
from caretally.sources.csv_files import READ_OPTIONS, read_csv_table
from caretally.sources.folders import Folder
from caretally.sources.parquet import open_checked, read_table, stage
from caretally.sources.schemas import ACTIVITIES, PARTICIPANTS, MissingColumnError
from caretally.streaming.queries import stream_activity_counts
from caretally.streaming.runner import FileStreamSource
from caretally.tables.queries import registered_visits
from tests.support import (
    make_input_table,
    make_contact_row,
    day,
    append_input_file,
    person,
    session_settings,
    values,
    write_tables,
)

VISIT = make_contact_row("2025-01-01")
SMALL_PARTITION_CONFIG = {"spark.sql.files.maxPartitionBytes": "10000"}


def as_unopened(files):
    null_columns = F.lit(None).cast("map<string, string>")
    return files.withColumns(
        {"columns": null_columns, "problem": F.lit("unknown scheme")}
    )


def missing_status_error_pattern(file_name):
    return rf"activities lacks required columns: activity_status in \S*/{file_name}"


@pytest.mark.parametrize(
    "job", [registered_visits, stream_activity_counts, standardize_raw_exports]
)
@pytest.mark.parametrize("faulty", [0, 1], ids=["first", "last"])
def test_missing_required_column_raises_error_with_file_name(
    spark, tmp_path, job, faulty
):
    data_dir = write_tables(tmp_path, activities=[VISIT])
    append_input_file(data_dir, "activities", [VISIT | {"row_seq": 2}])
    file_path = f"{data_dir}/activities.parquet/part-{faulty}.parquet"
    pq.write_table(pq.read_table(file_path).drop_columns("activity_status"), file_path)
    with pytest.raises(
        MissingColumnError, match=missing_status_error_pattern(f"part-{faulty}.parquet")
    ):
        job(spark, data_dir)


def test_invalid_file_arriving_during_stream_startup_is_not_ingested(spark, tmp_path):
    data_dir = write_tables(tmp_path, activities=[VISIT])
    batches = []
    source = FileStreamSource(spark, data_dir, ACTIVITIES)
    append_input_file(data_dir, "activities", [], without=["activity_status"])
    with pytest.raises(
        StreamingQueryException, match=missing_status_error_pattern("part-1.parquet")
    ):
        source.drain(
            source.rows, lambda *batch: batches.append(batch), Folder(spark, data_dir)
        )
    assert not batches


def test_files_readable_only_by_spark_are_validated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "read_columns", as_unopened)
    data_dir = write_tables(tmp_path, activities=[VISIT])
    append_input_file(data_dir, "activities", [VISIT])
    assert read_table(spark, data_dir, ACTIVITIES).count() == 2
    append_input_file(data_dir, "activities", [VISIT], without=["activity_status"])
    with pytest.raises(
        MissingColumnError, match=missing_status_error_pattern("part-2.parquet")
    ):
        read_table(spark, data_dir, ACTIVITIES)


def test_single_scan_distinguishes_missing_from_all_null_columns_of_any_type(
    spark, tmp_path
):
    noon = datetime(2025, 1, 1, 12)
    folder = tmp_path / "données 100%"
    samples = ["a", noon.date(), noon, noon.replace(tzinfo=UTC), 1, 1.5]
    arrays_32bit = [pa.array([1], pa.int32()), pa.array([1.5], pa.float32())]
    full_table = pa.table(
        [*([value] for value in samples), *arrays_32bit], [f"c.{n}" for n in range(8)]
    )
    tables_by_file = {
        f"without-{name}": full_table.drop_columns(name)
        for name in full_table.column_names
    }
    tables_by_file |= {
        "whole": full_table,
        "nulls": pa.Table.from_pylist([{}], full_table.schema),
    }
    folder.mkdir()
    for name, table in tables_by_file.items():
        pq.write_table(table, folder / name)

    fields = spark.read.parquet(str(folder / "whole")).schema.fields
    expected = [f"file:{folder}/without-{name}" for name in full_table.column_names]
    assert list(find_suspect_files(spark, str(folder), fields)) == expected

    pushdown_fields = [
        field for field in fields if field.dataType.typeName() != "timestamp_ntz"
    ]
    sentinel_df = read_sentinel_rows(spark, str(folder / "whole"), pushdown_fields)
    assert sentinel_df.collect() == []
    scan = sentinel_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_valid_file_containing_sentinel_value_is_accepted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "read_columns", as_unopened)
    data_dir = write_tables(tmp_path, activities=[VISIT])
    append_input_file(
        data_dir, "activities", [VISIT | {"activity_status": "\U0010ffff"}]
    )
    assert read_table(spark, data_dir, ACTIVITIES).count() == 2


def test_partition_and_renamed_columns_satisfy_required_columns(spark, tmp_path):
    participants = make_input_table("participants", [person("A"), person("B")])
    raw_table = participants.rename_columns({"participant_date_of_birth": "Born"})
    pq.write_to_dataset(raw_table, tmp_path, partition_cols=["participant_id"])
    column_mapping = {"Born": "participant_date_of_birth"}
    df = open_checked(spark, str(tmp_path), PARTICIPANTS, renamed=column_mapping)
    assert values(df, *PARTICIPANTS.required) == [
        (participant_id, day("1980-06-15")) for participant_id in "AB"
    ]


def test_screening_distinguishes_missing_from_empty_columns_and_handles_corrupt_file(
    spark, tmp_path
):
    folder = tmp_path / "données 100%/activities.parquet"
    end_of_month = datetime(2025, 3, 31, 23, 59, 59, tzinfo=UTC)
    edge_case_row = make_contact_row(
        None, activity_status="", activity_count=float("nan"), entered_at=end_of_month
    )
    append_input_file(
        folder.parent,
        "activities",
        [edge_case_row, edge_case_row | {"activity_count": None}],
    )
    append_input_file(
        folder.parent, "activities", [VISIT], ["activity_status", "activity_assessment"]
    )
    append_input_file(folder.parent, "activities", [])
    no_stats_table = make_input_table(
        "activities", [VISIT | {"activity_status": None}] * 3
    )
    pq.write_table(
        no_stats_table,
        folder / "part-3.parquet",
        write_statistics=False,
        row_group_size=2,
    )
    (folder / "part-4.parquet").write_text("corrupted on purpose, for the test")
    original_contents = {file: file.read_bytes() for file in folder.iterdir()}

    screen_export_files(spark, str(folder.parent), str(tmp_path), [ACTIVITIES])
    results = (
        pq.read_table(tmp_path / "screened_files.parquet").sort_by("file").to_pylist()
    )

    def get_column_results(column, *fields):
        return [
            tuple(map(row.get, fields))
            for row in results
            if row["column_name"] == column
        ]

    assert len(results) == 5 * len(ACTIVITIES.types)
    assert get_column_results(
        "activity_status", "month", "state", "row_count", "filled_count", "file_usable"
    ) == [
        (day("2025-03-01"), "filled", 2, 2, True),
        (day("2020-01-01"), "absent_required", 1, 0, False),
        (None, "empty", 0, 0, True),
        (day("2020-01-01"), "empty", 3, 0, True),
        (None, "unreadable", None, 0, False),
    ]
    assert get_column_results("activity_assessment", "state")[:2] == [
        ("empty",),
        ("absent_optional",),
    ]
    assert get_column_results("activity_count", "filled_count") == [
        (1,),
        (1,),
        (0,),
        (3,),
        (0,),
    ]
    assert {file: file.read_bytes() for file in folder.iterdir()} == original_contents


def write_participant_files(data_dir, *files):
    (data_dir / "participants.csv").mkdir()
    for file_index, participant_ids in enumerate(files):
        with (data_dir / f"participants.csv/{file_index}.csv").open(
            "w", newline=""
        ) as file:
            csv.writer(file).writerows(
                [PARTICIPANTS.required, *((pid, "") for pid in participant_ids)]
            )
    return str(data_dir)


def test_large_csv_file_is_read_in_parallel_with_stable_row_numbers(
    spark, tmp_path, monkeypatch
):
    participant_ids = [f'P{n}, "é"' if n % 3 else f"P{n}" for n in range(9000)]
    data_dir = write_participant_files(
        tmp_path, participant_ids[:8000], [], participant_ids[8000:]
    )
    staged_dfs = []
    monkeypatch.setattr(
        csv_files, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    with session_settings(spark, SMALL_PARTITION_CONFIG):
        split_rows = values(
            read_csv_table(spark, data_dir, PARTICIPANTS), "row_seq", "participant_id"
        )
        assert staged_dfs[0].select(F.spark_partition_id()).distinct().count() > 10
    assert [pid for _, pid in split_rows] == participant_ids
    assert [row_seq for row_seq, _ in split_rows[:8000]] == list(range(8000))

    monkeypatch.setattr(csv_files, "options_for", lambda *_: READ_OPTIONS)
    assert (
        values(
            read_csv_table(spark, data_dir, PARTICIPANTS), "row_seq", "participant_id"
        )
        == split_rows
    )


@pytest.mark.parametrize(
    "broken", ["two\nlines", 'a "quoted",\n"break"', "lone\rreturn"]
)
def test_csv_file_with_one_multiline_field_is_read_intact(spark, tmp_path, broken):
    participant_ids = [*(f"P{n}" for n in range(5000)), broken, "last"]
    with session_settings(spark, SMALL_PARTITION_CONFIG):
        df = read_csv_table(
            spark, write_participant_files(tmp_path, participant_ids), PARTICIPANTS
        )
        assert values(df, "row_seq", "participant_id") == list(
            enumerate(participant_ids)
        )
