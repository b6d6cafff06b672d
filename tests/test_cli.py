"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from caretally.cli import main
from caretally.jobs import discover_jobs
from tests.support import day, make_status_row, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_query_applies_options_and_writes_output(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, services=[make_status_row("Active", "2025-01-01")]
    )
    main(
        [
            "service_history",
            data_dir,
            "--report-date",
            "2025-06-30",
            "--output-dir",
            data_dir,
        ]
    )

    (spell,) = pq.read_table(tmp_path / "service_history.parquet").to_pylist()
    assert spell["service_status_end_date"] == day("2025-07-01")
    assert "2025-07-01" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
