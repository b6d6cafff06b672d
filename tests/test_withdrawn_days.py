"""Tests that late-arriving status rows rewrite only the census days of the spells they change."""

import pytest

from caretally.columns import ENROLLMENT
from caretally.incremental import census as rolling
from caretally.sources.editions import PART, Snapshot, next_edition
from caretally.sources.folders import Folder
from caretally.tables.report_tables import ReportTables
from tests.support import (
    assert_same_rows,
    append_input_file,
    person,
    make_status_row,
    values,
    write_tables,
)


@pytest.fixture
def roll(spark, tmp_path):
    """Build a census of twenty active enrollments and return a function that ingests status rows.

    The function checks the updated census against a full recompute and returns the distinct
    enrollment IDs whose days were written.
    """
    services = [make_status_row("Active", "2025-10-01", f"E{i}") for i in range(19)]
    services.append(make_status_row("Active", "2025-10-01", None))
    data_dir = write_tables(
        tmp_path / "data", participants=[person(), person()], services=services
    )
    folder = Folder(spark, tmp_path / "census")
    row_seqs = iter(range(100, 200))
    census = rolling.StoredCensus(folder)
    census.advance(ReportTables(spark, data_dir))

    def ingest_rows(*rows):
        previous_paths = Snapshot(folder).paths("days")
        append_input_file(
            data_dir, "services", [row | {"row_seq": next(row_seqs)} for row in rows]
        )
        census.advance(ReportTables(spark, data_dir))
        assert_same_rows(census.read(), ReportTables(spark, data_dir).daily_census)
        new_paths = set(Snapshot(folder).paths("days")).difference(previous_paths)
        return (
            values(spark.read.parquet(*new_paths).select(ENROLLMENT).distinct())
            if new_paths
            else []
        )

    return ingest_rows


def test_only_the_days_of_changed_enrollments_are_written(roll):
    assert roll(
        make_status_row("Inactive", "2025-10-20", "E1"),
        make_status_row("Not Admitted", None, "E2"),
    ) == [("E1",)]
    assert roll(
        make_status_row("Active", "2025-10-25", "E1"),
        make_status_row("On Hold", "2025-12-01", None),
    ) == [
        (None,),
        ("E1",),
    ]


def test_month_partition_with_many_withdrawn_days_is_fully_rewritten(roll):
    roll(make_status_row("Inactive", "2025-11-20", "E0"))
    discharges = [
        make_status_row("Inactive", "2025-12-02", f"E{i}") for i in range(1, 10)
    ]
    assert len(roll(*discharges)) == 19


def test_withdrawal_table_size_is_bounded(spark, roll, tmp_path, monkeypatch):
    monkeypatch.setattr(rolling, "MOST_WITHDRAWALS", 1)
    assert len(roll(make_status_row("Inactive", "2025-10-20", "E1"))) == 20
    assert (
        Snapshot(Folder(spark, tmp_path / "census")).read(rolling.WITHDRAWN).count()
        == 1
    )


def test_census_is_rebuilt_when_stored_days_lack_a_spell_key(spark, tmp_path):
    services = [make_status_row("Active", "2025-11-01")]
    data_dir = write_tables(
        tmp_path / "data", participants=[person()], services=services
    )
    folder = Folder(spark, tmp_path / "census")
    tables = ReportTables(spark, data_dir)
    with next_edition(folder) as snapshot_writer:
        snapshot_writer.write("spells", tables.census_by_file)
        partition_expr = f"string(trunc(date, 'month')) AS {PART}"
        snapshot_writer.write_parts(
            "days", tables.daily_census.selectExpr("*", partition_expr)
        )
    append_input_file(
        data_dir, "services", [make_status_row("Inactive", "2025-11-20", row_seq=2)]
    )
    census = rolling.StoredCensus(folder)
    tables = ReportTables(spark, data_dir)
    census.advance(tables)
    assert_same_rows(census.read(), tables.daily_census)
