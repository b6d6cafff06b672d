"""Tests that episode counts shuffle spells once, regardless of the number of rules and grains."""

import re

import pytest

from caretally.statistics import episode_counts
from caretally.tables.report_tables import ReportTables
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "count",
    [
        lambda tables: episode_counts.count_episodes(
            tables, *episode_counts.get_episode_rules()
        ),
        episode_counts.first_service_by_visit,
    ],
    ids=["all rules", "first services"],
)
def test_spells_are_exploded_only_after_shuffle(spark, awkward_dir, count):
    plan = get_physical_plan(
        count(ReportTables(spark, awkward_dir).staged(census=False))
    )
    (shuffle,) = re.findall(r"Exchange hashpartitioning\(participant_id.*", plan)
    assert "grain#" not in shuffle and "Generate" not in plan.partition(shuffle)[2]
