"""Streaming outputs match the batch jobs, regardless of micro-batch boundaries or restarts."""

import pytest
from caretally.jobs import discover_jobs
from caretally.options import ReportOptions
from tests.support import (
    SUPPORT_CENTRE,
    make_contact_row,
    day,
    append_input_file,
    make_code_rows,
    values,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def test_stream_cannot_resume_with_different_rules(spark, tmp_path):
    data_dir = write_tables(tmp_path, activities=[make_contact_row("2025-01-01")])
    STREAMING_JOBS["stream_activity_counts"](spark, data_dir, output_dir=data_dir)
    with pytest.raises(ValueError, match="built with fc_450_version=verA"):
        STREAMING_JOBS["stream_activity_counts"](
            spark, data_dir, ReportOptions(fc_450_version="verB"), data_dir
        )


def test_individuals_served_is_empty_without_enrollments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, statistical_codes=make_code_rows(SUPPORT_CENTRE, "455")
    )
    for row_seq in (1, 2):
        append_input_file(
            data_dir, "activities", [make_contact_row("2025-01-01", row_seq=row_seq)]
        )
        assert STREAMING_JOBS["stream_individuals_served"](
            spark, data_dir, output_dir=data_dir
        ).isEmpty()


def test_batch_and_stream_match_when_only_newer_files_have_a_column(spark, tmp_path):
    data_dir = str(tmp_path)
    append_input_file(
        data_dir, "statistical_codes", make_code_rows(SUPPORT_CENTRE, "512")
    )
    append_input_file(
        data_dir,
        "activities",
        [make_contact_row("2025-01-01")],
        without=["activity_assessment"],
    )
    assessment_note = "Assessment Complete/Outcome"
    append_input_file(
        data_dir,
        "activities",
        [
            make_contact_row(
                "2025-01-02", activity_assessment=assessment_note, row_seq=2
            )
        ],
    )
    stream_result_df = STREAMING_JOBS["stream_activity_counts"](spark, data_dir)
    batch_result_df = discover_jobs()["assessment_outcomes"](spark, data_dir).filter(
        "grain = 'centre'"
    )
    expected = [(day("2025-01-02"), SUPPORT_CENTRE, "512 80 12", 1)]
    assert (
        values(batch_result_df, *stream_result_df.columns)
        == values(stream_result_df)
        == expected
    )
