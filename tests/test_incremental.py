"""Incremental tables match a full rebuild after every delivery, even after interruptions."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from caretally.columns import ACCOUNT, DATE, ENROLLMENT, STATUS_END
from caretally.incremental.census import StoredCensus
from caretally.incremental.history import HISTORY, StoredHistory
from caretally.incremental.queries import (
    merge_service_history,
    roll_census_forward,
    upsert_visit_counts,
)
from caretally.incremental.visit_counts import StoredVisitCounts
from caretally.ingest.queries import standardize_raw_exports
from caretally.options import DEFAULT_OPTIONS
from caretally.sources.editions import Snapshot
from caretally.sources.folders import Folder
from caretally.sources.keyed_table import KeyedTable
from caretally.tables.report_tables import ReportTables
from tests.support import (
    CLINIC_CENTRE,
    OLD_TIMESTAMP,
    make_input_table,
    make_contact_row,
    day,
    append_input_file,
    make_code_rows,
    person,
    get_physical_plan,
    session_settings,
    make_status_row,
    values,
    write_tables,
)

EARLIER_OPTIONS = replace(DEFAULT_OPTIONS, report_date=day("2025-09-17"))


def stop(*_):
    raise RuntimeError("stopped")


def test_not_admitted_excludes_later_rows_and_closed_enrollments_are_not_rewritten(
    spark, tmp_path
):
    history = StoredHistory(Folder(spark, tmp_path))
    deliveries = [
        [
            make_status_row("Inactive", "2024-12-31", "KEPT"),
            make_status_row("On Waitlist", "2025-01-01"),
        ],
        [make_status_row("Not Admitted", "2025-02-01", row_seq=3)],
        [make_status_row("Active", "2025-03-01", row_seq=4)],
        [make_status_row("Inactive", "2025-04-01", row_seq=5)],
    ]
    partition_paths = set()
    for delivery_number, rows in enumerate(deliveries):
        history.apply(
            delivery_number, spark.createDataFrame(make_input_table("services", rows))
        )
        partition_paths.update(Snapshot(history.folder).paths(HISTORY, ["2024Q4"]))

    assert values(history.read(), ENROLLMENT) == [("KEPT",)]
    assert len(partition_paths) == 1
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(history.read())
    with pytest.raises(ValueError, match="delivery 9 cannot follow 3"):
        history.apply(
            9, spark.createDataFrame(make_input_table("services", deliveries[0]))
        )


def test_later_run_merges_new_rows_and_extends_open_end_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, services=[make_status_row("Active", "2019-01-01", e) for e in "AB"]
    )
    merge_service_history(spark, data_dir, output_dir=data_dir)
    later_timestamp = OLD_TIMESTAMP + timedelta(microseconds=1)
    discharge = make_status_row(
        "Inactive", "2019-06-01", "A", row_seq=3, entered_at=later_timestamp
    )
    append_input_file(data_dir, "services", [discharge])

    for _ in range(2):
        options = replace(DEFAULT_OPTIONS, report_date=day("2026-03-31"))
        history_df = merge_service_history(
            spark, data_dir, options, output_dir=data_dir
        )
    assert values(history_df, ENROLLMENT, STATUS_END) == [
        ("A", day("2019-06-01")),
        ("A", day("2026-04-01")),
        ("B", day("2026-04-01")),
    ]


def test_late_in_person_visit_replaces_remote_visit_on_same_date_only(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", statistical_codes=make_code_rows(CLINIC_CENTRE, "450")
    )
    counts = StoredVisitCounts(
        Folder(spark, tmp_path), ReportTables(spark, data_dir).centres
    )
    remote_visits = [
        make_contact_row(visit_date, "Non-face-to-face", centre=CLINIC_CENTRE)
        for visit_date in (None, "2020-01-01")
    ]
    for delivery_number, rows in enumerate(
        [remote_visits, [make_contact_row(None, centre=CLINIC_CENTRE, row_seq=3)]]
    ):
        counts.apply(
            delivery_number, spark.createDataFrame(make_input_table("activities", rows))
        )

    assert values(counts.read().filter("grain = 'centre'"), DATE, ACCOUNT) == [
        (None, "450 25 40"),
        (day("2020-01-01"), "451 25 40"),
    ]
    changes_df = spark.read.parquet(f"{tmp_path}/counts/changes/batch=1")
    assert set(values(changes_df, DATE)) == {(None,)}


def test_census_rerun_for_same_date_applies_late_discharge_and_new_start_date(
    spark, tmp_path
):
    services = [make_status_row("Active", "2025-01-01")]
    data_dir = write_tables(
        tmp_path / "data", participants=[person()], services=services
    )

    def count_census_days(options=DEFAULT_OPTIONS):
        return roll_census_forward(spark, data_dir, options, str(tmp_path)).count()

    assert count_census_days() == 365
    append_input_file(
        data_dir, "services", [make_status_row("Inactive", "2025-02-01", row_seq=2)]
    )
    assert count_census_days() == count_census_days() == 31
    assert Snapshot(Folder(spark, tmp_path / "daily_census")).number == 3
    assert (
        count_census_days(replace(DEFAULT_OPTIONS, census_start=day("2025-01-22")))
        == 10
    )
    stored_df = StoredCensus(Folder(spark, tmp_path / "daily_census")).read()
    assert "Exchange" not in get_physical_plan(stored_df)


def test_resent_raw_export_creates_no_duplicates(spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw")
    data_dir = str(tmp_path / "data")
    table = make_input_table(
        "services",
        [
            make_status_row("Active", "2025-01-01"),
            make_status_row("Inactive", "2025-02-01"),
        ],
    )
    for _ in range(2):
        path = f"{raw_dir}/services.parquet/part-0.parquet"
        pq.write_table(table.drop_columns(["row_seq", "entered_at"]), path)
        standardize_raw_exports(spark, raw_dir, data_dir)
        history_df = merge_service_history(
            spark, data_dir, output_dir=str(tmp_path), cutoffs=[]
        )
    expected = [(0, day("2025-02-01")), (1, DEFAULT_OPTIONS.open_end)]
    assert values(history_df, "row_seq", STATUS_END) == expected


def test_recounting_one_day_reads_only_its_month_partition(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", statistical_codes=make_code_rows(CLINIC_CENTRE, "450")
    )
    counts = StoredVisitCounts(
        Folder(spark, tmp_path), ReportTables(spark, data_dir).centres
    )
    monthly_visits = [
        make_contact_row(f"2025-{month:02}-05", centre=CLINIC_CENTRE)
        for month in range(1, 13)
    ]
    counts.apply(
        0, spark.createDataFrame(make_input_table("activities", monthly_visits))
    )
    original_upsert = KeyedTable.upsert

    def corrupt_other_months_then_upsert(*args):
        for path in tmp_path.glob("candidates/delivery=0/month=*/part-*"):
            if path.parent.name != "month=2025-03-01":
                path.write_text("corrupted on purpose, for the test")
        original_upsert(*args)

    monkeypatch.setattr(KeyedTable, "upsert", corrupt_other_months_then_upsert)
    late_visit = make_contact_row(
        "2025-03-05", participant="P2", centre=CLINIC_CENTRE, row_seq=13
    )
    counts.apply(1, spark.createDataFrame(make_input_table("activities", [late_visit])))
    assert values(counts.read().filter("value = 2"), DATE) == [(day("2025-03-05"),)] * 2
