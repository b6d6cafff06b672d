"""Tests for the jobs that write the report."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from caretally.columns import ACCOUNT, QUARTER_END, VALUE
from caretally.options import RULE_CHOICES, ReportOptions
from caretally.plans import queries as plans
from caretally.quality.queries import (
    input_faults,
    late_entry_restatement,
    submission_edit_checks,
)
from caretally.sources.schemas import MissingColumnError
from caretally.tables import history
from tests.support import (
    SUPPORT_CENTRE,
    make_contact_row,
    day,
    append_input_file,
    make_code_rows,
    person,
    read_csv_records,
    make_status_row,
    values,
    write_tables,
)

SPECIAL_CHARS_NAME = ' Côte, "East"\nWing '


@pytest.fixture
def data(tmp_path):
    """Input directory with one French-speaking client, admitted in 2020, and one assessment."""
    assessment_note = "Assessment Complete/Outcome"
    return write_tables(
        tmp_path / "data",
        participants=[person(participant_preferred_language="French")],
        services=[
            make_status_row("Active", "2020-01-01", service_name=SPECIAL_CHARS_NAME)
        ],
        activities=[
            make_contact_row(
                "2025-05-01",
                service_name=SPECIAL_CHARS_NAME,
                activity_assessment=assessment_note,
            )
        ],
        statistical_codes=make_code_rows(
            SUPPORT_CENTRE, "450 80 40", "455 80 40", "512", "950", "955"
        ),
        functional_centre_mapping=[
            {"funder_service_code": SUPPORT_CENTRE, "service_department": "Care"}
        ],
    )


def drop_columns(data_dir, table_name, columns):
    path = f"{data_dir}/{table_name}.parquet/part-0.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)


@pytest.mark.parametrize("rule", RULE_CHOICES)
def test_unknown_rule_is_rejected(rule):
    with pytest.raises(ValueError, match=rule):
        ReportOptions(**{rule: "verZ"})


def test_census_cannot_start_after_the_report_date():
    with pytest.raises(ValueError, match="census_start"):
        ReportOptions(report_date=day("2024-01-01"))


def test_late_entry_restatement_requires_entered_at_column(spark, data):
    drop_columns(data, "activities", ["entered_at"])
    with pytest.raises(MissingColumnError, match="activities .* entered_at"):
        late_entry_restatement(spark, data)


def test_resubmitting_a_quarter_replaces_only_that_quarter(spark, data, tmp_path):
    output_dir = str(tmp_path / "out")
    plans.quarterly_submission(spark, data, output_dir=output_dir)
    append_input_file(data, "activities", [make_contact_row("2025-05-02", row_seq=2)])
    plans.quarterly_submission(
        spark, data, output_dir=output_dir, quarter_ends=[day("2025-09-30")]
    )

    figures_df = spark.read.parquet(f"{output_dir}/quarterly_submission")
    assert values(
        figures_df.filter(f"{ACCOUNT} = '450 80 40'"), QUARTER_END, VALUE
    ) == [
        (day("2025-06-30"), 1.0),
        (day("2025-09-30"), 2.0),
        (day("2025-12-31"), 1.0),
    ]


def test_failed_edit_checks_are_written_for_review(spark, data, tmp_path):
    submission_edit_checks(spark, data, output_dir=str(tmp_path / "out"))
    failed_checks = read_csv_records(tmp_path / "out/failed_edit_checks")
    assert {record["rule"] for record in failed_checks} == {
        "admissions_cover_served",
        "needs_add_up",
    }


def test_invalid_rows_are_written_in_full(spark, data, tmp_path):
    append_input_file(
        data,
        "activities",
        [make_contact_row(None, participant="P9", row_seq=2, activity_count=-1)],
    )
    input_faults(spark, data, output_dir=str(tmp_path / "out"))

    (row,) = pq.read_table(tmp_path / "out/input_faults/activities.parquet").to_pylist()
    assert row["participant_id"] == "P9"
    assert row["rules"] == ["missing_date", "negative_number", "unknown_participant"]
