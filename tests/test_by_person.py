"""Tests that a staged census is shuffled once by participant, with hot keys counted separately."""

import re
from dataclasses import replace

import pytest
from caretally.operators.grains import CENTRE_AND_SERVICE
from caretally.options import DEFAULT_OPTIONS
from caretally.statistics.catalogue import served_days
from caretally.tables.report_tables import ReportTables
from tests.support import get_physical_plan


@pytest.mark.parametrize("version", ["verA", "verB", "verC"])
def test_shuffle_keys_exclude_month_and_grain(spark, awkward_dir, version):
    tables = ReportTables(
        spark, awkward_dir, replace(DEFAULT_OPTIONS, fc_455_version=version)
    ).staged()
    plan = get_physical_plan(served_days(tables, *CENTRE_AND_SERVICE))
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert shuffles and not any(
        re.search("month#|grain#", shuffle) for shuffle in shuffles
    )
