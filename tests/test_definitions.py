"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from caretally.columns import ENROLLMENT, PARTICIPANT
from caretally.jobs import discover_jobs
from caretally.tables.report_tables import ReportTables

JOBS = discover_jobs()


@pytest.mark.usefixtures("low_hot_key_threshold")
def test_edge_case_exports_have_hot_keys(spark, awkward_dir):
    hot_keys = ReportTables(spark, awkward_dir).hot_keys
    assert "E-HOT" in hot_keys[ENROLLMENT].values
    assert "WALK-IN" in hot_keys[PARTICIPANT].values
