"""Small test cases with hand-computed results for the most error-prone counting rules."""

from dataclasses import replace

import pytest

from caretally.analysis.queries import caseload_projection
from caretally.columns import (
    ACCOUNT,
    DATE,
    GRAIN,
    STATUS,
    STATUS_END,
    STATUS_START,
    VALUE,
)
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.statistics import queries as statistics
from caretally.tables import queries as tables
from caretally.tables.history import get_last_spells
from tests.support import (
    CLINIC_CENTRE,
    RESIDENCE_CENTRE,
    SUPPORT_CENTRE,
    make_contact_row,
    day,
    make_code_rows,
    person,
    make_status_row,
    values,
    write_tables,
)


def collect_by_centre(df, *columns):
    """Collect the centre-grain rows as tuples of the date string and the given columns."""
    centre_rows = values(df.filter("grain = 'centre'"), DATE, *columns)
    return [(row_date and str(row_date), *rest) for row_date, *rest in centre_rows]


def test_history_ends_each_status_at_next_start_date(spark, tmp_path):
    services = [
        make_status_row("Active", "2025-03-01"),
        make_status_row("Waiting for Assessment", "2025-01-01"),
        make_status_row("Waiting for Service Initiation", "2025-02-01"),
        make_status_row("On Waitlist", "2025-03-01"),
        make_status_row("Paused?", "2025-04-01"),
        make_status_row("Active", "2025-01-01", "REFUSED"),
        make_status_row("Not Admitted", None, "REFUSED", service_id="S--99"),
    ]
    history_df = tables.service_history(
        spark, write_tables(tmp_path, services=services)
    )
    assert values(history_df, STATUS_START, STATUS_END, STATUS) == [
        (day("2025-01-01"), day("2025-03-01"), "Waiting for Assessment"),
        (day("2025-03-01"), day("2025-03-01"), "On Waitlist"),
        (day("2025-03-01"), day("2025-04-01"), "Active"),
        (day("2025-04-01"), day("2026-01-01"), None),
    ]
    assert values(get_last_spells(history_df, 2), STATUS) == [(None,), ("Active",)]


def test_census_uses_configured_date_range_and_logs_undated_spells(
    spark, tmp_path, caplog
):
    services = [
        make_status_row("Active", "2020-01-01", "E1"),
        make_status_row("On Waitlist", "2023-03-01", "E2"),
        make_status_row("Active", None, "E3"),
    ]
    data_dir = write_tables(tmp_path, participants=[person()], services=services)
    options = ReportOptions(
        report_date=day("2023-03-01"), census_start=day("2023-02-28")
    )

    assert values(tables.daily_census(spark, data_dir, options), STATUS, DATE) == [
        ("Active", day("2023-02-28")),
        ("Active", day("2023-03-01")),
        ("On Waitlist", day("2023-03-01")),
        ("On Waitlist", day("2023-03-02")),
    ]
    assert "skips 1 spells" in caplog.text


def test_resident_is_counted_once_per_day_until_discharge_and_changes_age_band(
    spark, tmp_path
):
    services = [
        make_status_row(status, start, enrollment, centre=RESIDENCE_CENTRE)
        for enrollment in ("E1", "E2")
        for status, start in [("Active", "2025-05-30"), ("Inactive", "2025-06-02")]
    ]
    data_dir = write_tables(
        tmp_path,
        participants=[person(born="1959-05-31"), person(born="2000-01-01")],
        services=services,
        statistical_codes=make_code_rows(RESIDENCE_CENTRE, "403 45 20"),
    )
    assert collect_by_centre(
        statistics.resident_days(spark, data_dir), ACCOUNT, VALUE
    ) == [
        ("2025-05-30", "403 45 40", 1.0),
        ("2025-05-31", "403 45 20", 1.0),
        ("2025-06-01", "403 45 20", 1.0),
    ]


def test_first_waitlist_day_is_counted_only_at_centre_grain(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        participants=[person()],
        services=[
            make_status_row("On Waitlist", "2025-01-31"),
            make_status_row("Active", "2025-02-01"),
        ],
        statistical_codes=make_code_rows(SUPPORT_CENTRE, "406 99 10"),
    )
    assert values(statistics.waiting_for_service(spark, data_dir), GRAIN, DATE) == [
        ("centre", day("2025-01-31")),
        ("centre", day("2025-02-01")),
        ("service", day("2025-02-01")),
    ]


def test_nested_wait_shortens_episode_and_open_wait_ends_after_report_date(
    spark, tmp_path
):
    services = [
        make_status_row("On Waitlist", "2025-01-01", "E1"),
        make_status_row("Active", "2025-03-01", "E1"),
        make_status_row("On Waitlist", "2025-01-05", "E2"),
        make_status_row("Active", "2025-01-11", "E2"),
        make_status_row("On Waitlist", "2025-12-30", "E3"),
    ]
    days_waited_df = statistics.days_waited_for_service(
        spark, write_tables(tmp_path, services=services)
    )
    assert collect_by_centre(days_waited_df, VALUE) == [
        ("2025-01-11", 10.0),
        ("2026-01-01", 2.0),
    ]


def test_first_service_requires_no_other_active_enrollment(spark, tmp_path):
    periods = {
        "E1": ("2025-01-01", "2025-02-01"),
        "E2": ("2025-01-01", "2025-01-10"),
        "E3": ("2025-01-15", "2025-01-20"),
        "E4": ("2025-02-01", "2025-02-01"),
    }
    services = [
        make_status_row(status, start, enrollment)
        for enrollment, dates in periods.items()
        for status, start in zip(("Active", "Inactive"), dates, strict=True)
    ]
    codes = make_code_rows(SUPPORT_CENTRE, "506 80 40")
    data_dir = write_tables(
        tmp_path, participants=[person()], services=services, statistical_codes=codes
    )
    first_services_df = statistics.first_service_by_enrollment(spark, data_dir)
    assert collect_by_centre(first_services_df, VALUE) == [
        ("2025-01-01", 1.0),
        ("2025-02-01", 1.0),
    ]


def test_oldest_age_band_applies_to_same_quarter_of_every_year(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        participants=[person(born="1959-05-15")],
        services=[make_status_row("Active", "2024-04-05")],
        activities=[
            make_contact_row(contact_date, activity_duration=2.0)
            for contact_date in ("2024-04-04", "2024-04-05", "2024-07-01", "2025-05-15")
        ],
        statistical_codes=make_code_rows(SUPPORT_CENTRE, "455 80 20"),
    )
    assert collect_by_centre(
        statistics.served_enrolled_and_visited(spark, data_dir), ACCOUNT
    ) == [
        ("2024-04-05", "455 80 20"),
        ("2024-07-01", "455 80 40"),
        ("2025-05-15", "455 80 20"),
    ]


def test_highest_priority_visit_per_day_is_selected_at_each_grain(spark, tmp_path):
    activities = [
        make_contact_row(
            "2025-01-01", activity_type, centre=CLINIC_CENTRE, service_name=service
        )
        for activity_type, service in [
            ("Non-face-to-face", "Line"),
            ("Face-to-face Virtual", "Rooms"),
            ("Face-to-face", "Rooms"),
        ]
    ]
    codes = make_code_rows(CLINIC_CENTRE, "451 25 40")
    data_dir = write_tables(tmp_path, activities=activities, statistical_codes=codes)
    assert values(
        statistics.mental_health_visits(spark, data_dir), "service_name", ACCOUNT, VALUE
    ) == [
        (None, "450 25 40", 1.0),
        ("Line", "451 25 40", 1.0),
        ("Rooms", "450 25 40", 1.0),
    ]


@pytest.mark.parametrize(("version", "visits"), [("verA", 3.0), ("verB", 5.0)])
def test_short_visits_are_counted_only_when_enabled(spark, tmp_path, version, visits):
    activities = [
        make_contact_row("2025-01-01", activity_duration=n)
        for n in (None, 0, -1, 5, 5.5)
    ]
    codes = make_code_rows(SUPPORT_CENTRE, "450 80 40")
    data_dir = write_tables(tmp_path, activities=activities, statistical_codes=codes)
    options = replace(DEFAULT_OPTIONS, fc_450_version=version)
    counts_df = statistics.support_service_visits(spark, data_dir, options)
    assert collect_by_centre(counts_df, VALUE) == [("2025-01-01", visits)]


@pytest.mark.parametrize(
    ("version", "code"), [("verCMHA", "452 65 00"), ("verCSS", "452 60 00")]
)
def test_referral_centre_uses_configured_sector(spark, tmp_path, version, code):
    referral_centre = "72 5 70 10"
    activities = [
        make_contact_row(
            None, participant="Unregistered", centre=referral_centre, service_id="S--99"
        )
    ]
    data_dir = write_tables(
        tmp_path,
        activities=activities,
        statistical_codes=make_code_rows(referral_centre, code),
    )
    options = replace(DEFAULT_OPTIONS, ir_version=version)
    counts_df = statistics.unidentified_interactions(spark, data_dir, options)
    assert collect_by_centre(counts_df, ACCOUNT) == [(None, code)]


def test_closed_files_use_earliest_reason_per_participant(spark, tmp_path):
    services = [
        make_status_row(
            "Inactive",
            close_date,
            close_date,
            service_decision_date=day(close_date),
            service_status_reason=reason,
        )
        for close_date, reason in [
            ("2025-06-01", "44 later"),
            ("2025-01-01", "32 earlier"),
        ]
    ]
    closed_df = statistics.files_closed(
        spark, write_tables(tmp_path, services=services)
    )
    assert values(closed_df, DATE, ACCOUNT) == [
        (day("2025-01-01"), "511 80 32"),
        (day("2025-06-01"), "511 80 32"),
    ]


def test_projection_applies_observed_transition_rates(spark, tmp_path):
    services = [
        make_status_row("On Waitlist", "2025-10-05", "E1"),
        make_status_row("On Waitlist", "2025-10-05", "E2"),
        make_status_row("Active", "2025-12-05", "E2"),
    ]
    projection_df = caseload_projection(
        spark, write_tables(tmp_path, services=services)
    )
    next_month = dict(
        values(projection_df.filter("months_ahead = 1"), STATUS, "enrollments")
    )
    assert next_month["On Waitlist"] == pytest.approx(2 / 12 + 3 / 4)
    assert next_month["Active"] == pytest.approx(1 + 1 / 4)
    assert next_month["Inactive"] == 0
