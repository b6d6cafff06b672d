"""Tests for loading CSV files and raw exports. All data, including bad records, is synthetic."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caretally.ingest import queries as ingest
from caretally.ingest.raw_exports import RawLayout
from caretally.sources import schemas
from caretally.sources.csv_files import write_csv
from caretally.sources.folders import Folder
from caretally.sources.parquet import publish_tables, read_stored_table, read_table
from caretally.tables.queries import registered_visits
from tests.support import (
    assert_same_rows,
    make_contact_row,
    day,
    make_status_row,
    values,
    write_tables,
)


def write_headers(folder):
    for schema in schemas.EXPORTS:
        (folder / f"{schema.name}.csv").write_text(",".join(schema.types) + "\n")


def nullify_empty_strings(table):
    rows = [
        {name: None if v == "" else v for name, v in row.items()}
        for row in table.to_pylist()
    ]
    return pa.Table.from_pylist(rows, table.schema)


def test_exports_round_trip_through_csv(spark, awkward_dir, tmp_path):
    for schema in schemas.EXPORTS:
        write_csv(
            read_table(spark, awkward_dir, schema), f"{tmp_path}/{schema.name}.csv"
        )
    profile_df = ingest.load_interim_csv(spark, str(tmp_path), str(tmp_path / "out"))

    expected_profile = []
    for schema in schemas.EXPORTS:
        original = nullify_empty_strings(
            pq.read_table(f"{awkward_dir}/{schema.name}.parquet")
        )
        assert_same_rows(
            read_stored_table(spark, str(tmp_path / "out"), schema.name), original
        )
        for name, column in zip(original.column_names, original.columns, strict=True):
            counts = (
                len(column),
                pc.count(column).as_py(),
                pc.count_distinct(column).as_py(),
            )
            expected_profile.append((schema.name, name, *counts))
    assert values(profile_df) == sorted(expected_profile)


def test_csv_columns_may_be_reordered_or_optional(spark, tmp_path):
    write_headers(tmp_path)
    (tmp_path / "participants.csv").write_bytes(
        b"participant_date_of_birth,participant_id,row_seq\r\n1980-01-02,P1,7\r\n"
    )
    profile_df = ingest.load_interim_csv(spark, str(tmp_path), str(tmp_path))

    stored_df = read_stored_table(spark, str(tmp_path), "participants")
    assert values(stored_df) == [(7, "P1", day("1980-01-02"), None, None)]
    assert ("services", "row_seq", 0, 0, 0) in values(profile_df)


@pytest.mark.parametrize("record", ["1,P1,someday,,", "1,P1", "1,P1,,,,surplus"])
def test_malformed_record_fails_the_load(spark, tmp_path, record):
    write_headers(tmp_path)
    with (tmp_path / "participants.csv").open("a") as file:
        file.write(f"{record}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        ingest.load_interim_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*.parquet"))


def test_code_refresh_trims_values_and_overwrites_previous_list(spark, tmp_path):
    header = ",".join(schemas.STATISTICAL_CODES.types)
    for records in ["old,old,old,old\n", '\t72 5 ," A,  b\xa0 ",455 80 20, NA \n' * 2]:
        (tmp_path / "statistical_codes.csv").write_text(
            f"{header}\n{records}", encoding="utf-8"
        )
        codes_df = ingest.refresh_statistical_codes(spark, str(tmp_path), str(tmp_path))
    assert values(codes_df) == [("72 5", "A,  b\xa0", "455 80 20", None)] * 2


def test_standardization_corrects_misspelled_values(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path / "raw",
        activities=[
            make_contact_row(
                "2025-01-01",
                "face-to-face",
                centre="725 82 20",
                activity_status="completed ",
            ),
            make_contact_row(
                "2025-01-02", centre="72 5 12 76 14 ", service_name="CLUB"
            ),
            make_contact_row(
                "2025-01-03", "Walk", centre="72 5 8", service_name="Other"
            ),
        ],
        services=[
            make_status_row("Inactive ", "2025-01-01"),
            make_status_row("Active", "2025-01-01", " "),
        ],
        functional_centre_mapping=[{"service_name": "Club"}] * 2,
    )
    first_pass_dir = str(tmp_path / "once")
    second_pass_dir = str(tmp_path / "twice")
    corrections_df = ingest.standardize_raw_exports(spark, raw_dir, first_pass_dir)

    assert values(
        registered_visits(spark, first_pass_dir), "funder_service_code", "service_name"
    ) == [
        ("72 5 12 76 14", "Club"),
        ("72 5 82 20", "Club"),
    ]
    assert ("activities", "funder_service_code", 3, 2, 0) in values(corrections_df)
    assert values(
        read_stored_table(spark, first_pass_dir, "services"), "service_status"
    ) == [("Inactive",)]
    assert values(
        read_stored_table(spark, first_pass_dir, "services_rejected"), "row_seq"
    ) == [(2,)]
    assert (
        ingest.standardize_raw_exports(spark, first_pass_dir, second_pass_dir)
        .filter("corrected_count > 0")
        .isEmpty()
    )


def test_valid_and_rejected_rows_are_computed_once_and_may_be_empty(spark, tmp_path):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda x: evaluation_count.add(1) or x, "long"
    ).asNondeterministic()
    tables = {
        "numbers": spark.range(4, numPartitions=2).select(counting_udf("id").alias("n"))
    }
    for run_count, valid_count in enumerate([3, 0, 4], start=1):
        publish_tables(
            tables, Folder(spark, tmp_path), {"numbers": F.col("n") >= valid_count}
        )
        for name, expected in {
            "numbers": range(valid_count),
            "numbers_rejected": range(valid_count, 4),
        }.items():
            assert values(read_stored_table(spark, str(tmp_path), name)) == [
                (n,) for n in expected
            ]
        assert evaluation_count.value == 4 * run_count


def test_layout_maps_source_names_synonyms_and_date_formats(spark, tmp_path):
    raw_dir = write_tables(tmp_path)
    (tmp_path / "clients.csv").write_text(
        "Client No.,Born,Lang\n7,31/01/1950,fr\n8,unknown,en\n"
    )
    column_mapping = {
        "Client No.": "participant_id",
        "Born": "participant_date_of_birth",
        "Lang": "participant_preferred_language",
    }
    layout = RawLayout(
        files={"participants": "clients.csv"},
        columns={"participants": column_mapping},
        synonyms={"participant_preferred_language": {"FR": "French"}},
        date_formats=("dd/MM/yyyy",),
    )
    ingest.standardize_raw_exports(spark, raw_dir, str(tmp_path / "out"), layout)

    assert values(read_stored_table(spark, str(tmp_path / "out"), "participants")) == [
        (
            0,
            "7",
            day("1950-01-31"),
            None,
            "French",
            "participant_preferred_language",
            "",
        ),
        (1, "8", None, None, "en", "", "participant_date_of_birth"),
    ]


def test_missing_entry_time_defaults_to_file_modification_time(spark, tmp_path):
    raw_dir = write_tables(tmp_path, activities=[make_contact_row("2025-01-01")])
    path = tmp_path / "activities.parquet/part-0.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["entered_at", "row_seq"]), path)
    ingest.standardize_raw_exports(spark, raw_dir, str(tmp_path / "out"))

    stored_row = read_stored_table(spark, str(tmp_path / "out"), "activities").first()
    assert stored_row.entered_at.timestamp() == pytest.approx(
        path.stat().st_mtime, abs=1
    )
