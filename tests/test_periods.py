"""Tests for the period-merging helpers and for building episodes from visits."""

import pytest
from caretally.operators.periods import intersect_periods, merge_periods, merge_waits
from caretally.options import DEFAULT_OPTIONS
from caretally.tables.queries import contact_episodes, service_history
from tests.support import (
    CLINIC_CENTRE,
    SUPPORT_CENTRE,
    make_contact_row,
    day,
    values,
    write_tables,
)

EPISODE_COLUMNS = ("island", "merged_start_date", "merged_end_date")


@pytest.fixture(params=["usual", "hot"])
def stays(spark, request):
    """A user-supplied table with no row numbers and column names that clash with the operator's."""
    if request.param == "hot":
        request.getfixturevalue("low_hot_key_threshold")
    spans = [(1, 10), (3, 5), (10, 12), (14, None), (None, 2), *[(13, 12)] * 70]
    rows = [
        ("P1", SUPPORT_CENTRE, *(n and day(f"2025-01-{n:02}") for n in span), "x")
        for span in spans
    ]
    columns = ["participant_id", "funder_service_code", "end", "start", "grain"]
    return spark.createDataFrame(rows, columns)


def make_january_episodes(*episodes):
    return [
        (island, *(d and day(f"2025-01-{d:02}") for d in days))
        for island, *days in episodes
    ]


def test_user_supplied_table_is_merged_by_each_date_rule(stays):
    args = stays, "end", "start", day("2025-01-20"), "centre"
    inverted_periods = [(n, 13, 12) for n in range(1, 71)]
    expected = make_january_episodes(
        (None, None, 2), (0, 1, 12), *inverted_periods, (71, 14, 21)
    )
    assert values(merge_periods(*args), *EPISODE_COLUMNS) == expected
    assert values(intersect_periods(*args), *EPISODE_COLUMNS)[
        1:2
    ] == make_january_episodes((0, 10, 10))
    waits = values(merge_waits(*args), "island", "periods", "days_waited")
    assert waits[:3] + waits[-1:] == [
        (None, 1, None),
        (0, 3, 11),
        (1, 1, -1),
        (71, 1, 7),
    ]


def test_unknown_grain_is_rejected(spark):
    with pytest.raises(ValueError, match="department"):
        merge_periods(
            spark.range(1), "id", "id", DEFAULT_OPTIONS.report_date, "department"
        )


def test_visits_exactly_idle_limit_apart_share_an_episode(spark, tmp_path):
    visits = [make_contact_row(f"2025-01-{n:02}") for n in (1, 1, 6, 12)]
    visits += [
        make_contact_row("2025-01-09", centre=CLINIC_CENTRE),
        make_contact_row(None),
        make_contact_row("2026-01-01"),
    ]
    episodes_df = contact_episodes(
        spark, write_tables(tmp_path, activities=visits), idle_limit=5
    )
    actual = values(
        episodes_df.filter("grain = 'organization' AND sr_code = '80'"),
        *EPISODE_COLUMNS,
        "visits",
    )
    assert [row[:3] for row in actual] == make_january_episodes((0, 1, 11), (1, 12, 17))
    assert [row[3] for row in actual] == [3, 1]
