"""Tests for schema drift: files of one export that differ in column types or column name case."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caretally.incremental.deliveries import iter_pending_deliveries
from caretally.ingest.queries import standardize_raw_exports
from caretally.sources.folders import Folder
from caretally.sources.parquet import read_stored_table, read_table
from caretally.sources.schemas import (
    ACTIVITIES,
    CENTRE_MAPPING,
    PARTICIPANTS,
    MissingColumnError,
)
from tests.support import (
    make_input_table,
    assert_same_rows,
    make_contact_row,
    day,
    person,
    get_physical_plan,
    values,
    write_tables,
)

BORN = "participant_date_of_birth"
LANGUAGE = "participant_preferred_language"


def write_file(data_dir, name, number, rows, without=(), **columns):
    """Write one part file of an input table, inferring the types of `columns` from their values."""
    table = make_input_table(name, rows).drop_columns(list(without))
    path = data_dir / f"{name}.parquet/part-{number}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(dict(zip(table.column_names, table.columns)) | columns), path
    )
    return path


@pytest.mark.parametrize(
    "numbers", [(0, 1, 2), (2, 0, 1)], ids=["standard first", "odd first"]
)
def test_each_file_is_read_with_its_own_schema(spark, tmp_path, numbers):
    visits = [
        make_contact_row(
            "2025-01-01", row_seq=1, activity_duration=7.5, activity_group_id="G1"
        ),
        make_contact_row("2025-01-02", row_seq=2, participant="17"),
        make_contact_row(None, row_seq=3, activity_count=None),
    ]
    retyped_columns = {
        "activity_date": [datetime(2025, 1, 2, 23, 59)],
        "activity_duration": [30],
        "participant_id": [17],
        "activity_group_id": [None],
    }
    null_count_columns = {
        "activity_count": pa.nulls(1, pa.bool_()),
        "row_seq": pa.array([3], pa.int32()),
    }
    for number, visit, columns in zip(
        numbers, visits, [{}, retyped_columns, null_count_columns], strict=True
    ):
        write_file(tmp_path, "activities", number, [visit], **columns)
    assert_same_rows(
        read_table(spark, str(tmp_path), ACTIVITIES),
        make_input_table("activities", visits),
    )


def test_row_numbers_span_schemas_and_filters_are_pushed_down_to_each_scan(
    spark, tmp_path
):
    for number, birth_date in enumerate(
        ["1980-06-15", day("1990-01-01"), "2000-02-29"]
    ):
        rows = [person(f"P{number}")]
        write_file(
            tmp_path, "participants", number, rows, ["row_seq"], **{BORN: [birth_date]}
        )
    participants_df = read_table(spark, str(tmp_path), PARTICIPANTS)
    assert [
        birth_date.year for _, birth_date in values(participants_df, "row_seq", BORN)
    ] == [1980, 1990, 2000]
    plan = get_physical_plan(
        participants_df.filter("participant_id = 'P1'").select(BORN)
    )
    assert plan.count("EqualTo(participant_id,P1)") == 2


def test_files_from_different_writers_with_same_types_share_one_scan(spark, tmp_path):
    folder = write_file(
        tmp_path, "activities", 0, [make_contact_row("2025-01-01")]
    ).parent
    write_file(tmp_path, "activities", 1, [], ["activity_assessment"])
    spark.read.parquet(str(folder)).coalesce(1).write.parquet(
        str(folder), mode="append"
    )
    assert (
        get_physical_plan(read_table(spark, str(tmp_path), ACTIVITIES)).count(
            "FileScan"
        )
        == 1
    )


def test_missing_column_is_reported_despite_type_mismatch_in_earlier_file(
    spark, tmp_path
):
    write_file(tmp_path, "participants", 0, [person()])
    write_file(tmp_path, "participants", 1, [person()], participant_id=[7])
    write_file(tmp_path, "participants", 2, [person()], [BORN])
    with pytest.raises(MissingColumnError, match=rf"{BORN} in \S*/part-2.parquet"):
        read_table(spark, str(tmp_path), PARTICIPANTS)


def test_optional_column_is_matched_case_insensitively_across_files(spark, tmp_path):
    write_file(
        tmp_path,
        "participants",
        0,
        [person()],
        [LANGUAGE],
        **{LANGUAGE.upper(): ["Cree"]},
    )
    write_file(tmp_path, "participants", 1, [person()], **{LANGUAGE: ["French"]})
    participants_df = read_table(spark, str(tmp_path), PARTICIPANTS)
    assert values(participants_df, LANGUAGE) == [("Cree",), ("French",)]


def test_extra_mapping_columns_are_preserved(spark, tmp_path):
    write_file(tmp_path, CENTRE_MAPPING.name, 0, [{"service_id": "S1"}], site=["North"])
    write_file(
        tmp_path, CENTRE_MAPPING.name, 1, [{}], service_id=[2], **{"no. of beds": [8]}
    )
    mapping_df = read_table(spark, str(tmp_path), CENTRE_MAPPING)
    assert sorted(CENTRE_MAPPING.extras(mapping_df.columns)) == ["no. of beds", "site"]
    actual = values(mapping_df, "service_id", "site", "`no. of beds`")
    assert actual == [("2", None, 8), ("S1", "North", None)]


def test_raw_exports_with_mixed_schemas_are_standardized(spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw", participants=[person()])
    column_overrides = {BORN: ["1990-01-01", "unknown"], "row_seq": [2, 3]}
    write_file(
        tmp_path / "raw",
        "participants",
        1,
        [person("P2"), person("P3")],
        **column_overrides,
    )
    standardize_raw_exports(spark, raw_dir, str(tmp_path))
    assert values(
        read_stored_table(spark, str(tmp_path), "participants"), "row_seq", BORN
    ) == [
        (1, day("1980-06-15")),
        (2, day("1990-01-01")),
        (3, None),
    ]


def test_delivery_with_new_schema_reads_only_its_own_files(spark, tmp_path):
    data_dir = str(tmp_path)
    intakes = Folder(spark, tmp_path / "intakes")
    older_file = write_file(
        tmp_path,
        "activities",
        0,
        [make_contact_row("2025-01-01")],
        activity_duration=[30],
    )
    list(iter_pending_deliveries(data_dir, ACTIVITIES, intakes, [], None))
    write_file(
        tmp_path,
        "activities",
        1,
        [make_contact_row("2025-01-02", row_seq=2, activity_duration=7.5)],
    )
    (delivery,) = iter_pending_deliveries(data_dir, ACTIVITIES, intakes, [], 0)
    older_file.write_text("corrupted on purpose, for the test")
    assert values(delivery.rows, "row_seq", "activity_duration") == [(2, 7.5)]
