"""The individuals-served statistics reuse a single shuffle of the visited days by service."""

import re

from caretally.operators.grains import CENTRE_AND_SERVICE
from caretally.statistics.catalogue import served_days
from caretally.tables.report_tables import ReportTables
from tests.support import get_physical_plan


def test_visited_days_by_service_are_shuffled_once(spark, awkward_dir):
    served_days_df = served_days(
        ReportTables(spark, awkward_dir).staged(), *CENTRE_AND_SERVICE
    )
    assert served_days_df.collect()
    final_plan = get_physical_plan(served_days_df).partition("== Initial Plan ==")[0]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*service_name#[^\]]*,days#", final_plan
            )
        )
        == 1
    )
