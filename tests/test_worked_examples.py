"""Tests of job output against hand-calculated results for a small, fictional provider.

Ann, who is 85, frail and speaks French, waits for an assessment from 1 to 4 May 2025, attends a
club from 4 to 6 May and is discharged with reason code 12. Ben, who is 44, lives in a residence on
5 May, and has been on the club's waitlist since 21 December. Cy has no participant record and a
single contact.
"""

from datetime import UTC, date, datetime

import pytest

from caretally.columns import (
    ACCOUNT,
    CENTRE,
    DATE,
    FIRST_CONTACT,
    GRAIN,
    PARTICIPANT,
    VALUE,
)
from caretally.jobs import discover_jobs
from tests.support import (
    RESIDENCE_CENTRE,
    SUPPORT_CENTRE,
    make_contact_row,
    make_code_rows,
    person,
    make_status_row,
    values,
    write_tables,
)

CLUB = SUPPORT_CENTRE
HOME = RESIDENCE_CENTRE
ALL = "82 9 90"
MAY = {day: date(2025, 5, day) for day in range(1, 32)}
JUNE_30 = date(2025, 6, 30)
YEAR_END = date(2025, 12, 31)

ELDERLY_ATTRIBUTES = {"participant_funder_age_group_code": "20"}
ANN_ATTRIBUTES = {
    "participant_preferred_language": "French",
    "participant_ohrs_special_needs": "Frail And-or Elderly",
}
GROUP_SESSION_ATTRIBUTES = {
    "activity_individual_group": "Group",
    "activity_group_id": "G1",
    "activity_duration": 90,
}
ASSESSMENT_NOTE = "Seen.\nAssessment Complete/Outcome – Eligible – Adult Day"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    ann_service_attrs = {
        "service_decision_date": MAY[3],
        "service_worker_id": "W1",
        **ELDERLY_ATTRIBUTES,
    }
    accounts = (
        "248 80 12,265,266,406 99,407 99,454,483,489,491,492,506,512,513,950,955".split(
            ","
        )
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        participants=[person("Ann", "1940-01-01", **ANN_ATTRIBUTES), person("Ben")],
        services=[
            make_status_row(
                "Waiting for Assessment", "2025-05-01", "A1", "Ann", **ann_service_attrs
            ),
            make_status_row("Active", "2025-05-04", "A1", "Ann", **ann_service_attrs)
            | {FIRST_CONTACT: MAY[5]},
            make_status_row(
                "Inactive",
                "2025-05-06",
                "A1",
                "Ann",
                service_status_reason="12 Moved",
                **ann_service_attrs,
            ),
            make_status_row(
                "Active", "2025-05-05", "B1", "Ben", HOME, service_worker_id="W1"
            ),
            make_status_row("Inactive", "2025-05-06", "B1", "Ben", HOME),
            make_status_row("On Waitlist", "2025-12-21", "B2", "Ben"),
        ],
        activities=[
            make_contact_row(
                "2025-05-05",
                "Non-face-to-face",
                "Ann",
                activity_worker_count=2,
                **ELDERLY_ATTRIBUTES,
            ),
            make_contact_row(
                "2025-05-05",
                participant="Ann",
                activity_worker_count=3,
                **GROUP_SESSION_ATTRIBUTES,
                **ELDERLY_ATTRIBUTES,
            ),
            make_contact_row(
                "2025-05-05",
                participant="Unregistered",
                activity_count=4,
                **GROUP_SESSION_ATTRIBUTES,
            ),
            make_contact_row(
                "2025-05-02",
                "Assessment",
                "Ann",
                activity_assessment=ASSESSMENT_NOTE,
                **ANN_ATTRIBUTES,
                **ELDERLY_ATTRIBUTES,
            ),
            make_contact_row(
                "2025-05-09",
                "Meal delivery",
                "Cy",
                service_sub_service_name="Hot lunch",
                activity_count=2,
                entered_at=datetime(2025, 7, 1, tzinfo=UTC),
            ),
            make_contact_row(
                "2025-05-09", "Meal delivery", "Ann", service_sub_service_name="Soup"
            ),
            make_contact_row(
                "2025-05-05",
                participant="Ann",
                activity_duration=5,
                **ELDERLY_ATTRIBUTES,
            ),
            make_contact_row(
                "2025-05-05", participant="Ann", activity_status="No Show"
            ),
            make_contact_row("2025-05-05", "Travel", "Ann"),
            make_contact_row("2025-05-05", participant="Ben", centre=HOME),
        ],
        statistical_codes=[
            *make_code_rows(CLUB, *accounts),
            make_code_rows(CLUB, "455 80 20")[0]
            | {"funder_statistical_account_category": "455"},
            *make_code_rows(HOME, "401 45 40", "410 45 40", "454"),
        ],
        functional_centre_mapping=[
            {CENTRE: CLUB, "service_name": "Club", "service_department": "Seniors"}
        ],
        funding_targets=[
            {
                "fiscal_year": 2025,
                CENTRE: CLUB,
                "funder_target_category": "Individuals Served by Functional Centre",
                "target_value": target,
            }
            for target in (9, 2)
        ],
    )
    return lambda job_name: discover_jobs()[job_name](spark, data_dir)


EXPECTED_STATISTICS = {
    "meals_delivered": [
        (MAY[2], "248 80 NA", 1),
        (MAY[5], "248 80 NA", 2),
        (MAY[9], "248 80 12", 2),
        (MAY[9], "248 80 16", 1),
    ],
    "provider_interactions": [(MAY[5], "265 80 01", 2)],
    "provider_group_interactions": [(MAY[5], "266 00 03", 3 + 1)],
    "resident_admissions": [(MAY[5], "401 45 40", 1)],
    "waiting_for_assessment": [(MAY[day], "406 99 10", 1) for day in (1, 2, 3, 4)],
    "days_waited_for_assessment": [(MAY[4], "407 80 20", 3)],
    "service_discharges": [(MAY[6], "410 45 40", 1), (MAY[6], "513 80 12", 1)],
    "hours_of_care": [(MAY[5], "454 45 40", 0.5), (MAY[5], "454 80 20", 0.5 + 1.5)],
    "attendance_days": [(MAY[5], "483 80 21", 1)],
    "new_referrals": [(MAY[3], "489 80 20", 1)],
    "group_attendance": [(MAY[5], "491 60 10", 4), (MAY[5], "491 80 20", 1)],
    "group_sessions": [(MAY[5], "492 00 30", 1)],
    "first_service_by_visit": [(MAY[5], "506 80 20", 1)],
    "assessment_outcomes": [(MAY[2], "512 80 21", 1)],
}

VISIT_DAYS = [(MAY[2], "Ann"), (MAY[5], "Ann"), (MAY[9], "Ann"), (MAY[9], "Cy")]
AGE_BAND_BY_PERSON = {"Ann": "2", "Cy": "4"}
EXPECTED_PERSON_ROWS = {
    "served_visited": [
        (visit_date, f"455 80 {AGE_BAND_BY_PERSON[participant]}0", participant)
        for visit_date, participant in VISIT_DAYS
    ]
    * 2,
    "served_enrolled": [(MAY[4], "455 80 20", "Ann"), (MAY[5], "455 80 20", "Ann")] * 2,
    "organization_served_visited": [
        (visit_date, f"855 {sector} 5{AGE_BAND_BY_PERSON[participant]}", participant)
        for visit_date, participant in VISIT_DAYS
        for sector in (25, 80)
    ],
    "organization_served_enrolled": [
        (MAY[4], "855 80 52", "Ann"),
        (MAY[5], "855 80 52", "Ann"),
        (MAY[5], "855 25 54", "Ben"),
    ],
    "french_served_visited": [
        (MAY[2], "950 10 80", "Ann"),
        (MAY[2], "950 80 10", "Ann"),
    ],
    "french_served_enrolled": [
        (MAY[day], account, "Ann")
        for day in (4, 5)
        for account in ("950 10 80", "950 80 10", "950 80 10")
    ],
    "needs_served_visited": [(MAY[2], "955 80 20", "Ann")] * 2,
    "needs_served_enrolled": [
        (MAY[4], "955 80 20", "Ann"),
        (MAY[5], "955 80 20", "Ann"),
    ]
    * 2,
}

# Maps each query name to a filter condition and the expected matching rows, with all columns.
EXPECTED_RESULTS = {
    "year_to_date_totals": (
        f"{ACCOUNT} = '248 80 12' AND date IN ('2025-05-08', '2025-05-09', '2025-12-31')",
        [
            (2025, MAY[9], CLUB, "248 80 12", 2, 2),
            (2025, YEAR_END, CLUB, "248 80 12", 0, 2),
        ],
    ),
    "year_to_date_individuals": (
        f"{ACCOUNT} = '455 80 20' AND date <= '2025-05-06'",
        [
            (2025, MAY[5], CLUB, "455 80 20", 1, 1, 1),
            (2025, MAY[6], CLUB, "455 80 20", 0, 0, 1),
        ],
    ),
    "target_attainment": (
        "true",
        [
            (
                2025,
                CLUB,
                "Individuals Served by Functional Centre",
                2,
                1,
                275 / 365,
                365 / 550,
            )
        ],
    ),
    "average_assessment_wait": ("true", [(2025, CLUB, 3, 1, 3)]),
    "average_group_size": (
        "grain = 'service'",
        [("service", JUNE_30, CLUB, "Club", 5, 1, 5)],
    ),
    "combined_meals": ("true", [(MAY[1], CLUB, "Club", 2, 0, 1, 3, 2.5)]),
    "department_rollup": (
        "statistic = '454'",
        [
            (2025, "454", "department", "Seniors", None, None, 2),
            (2025, "454", "department", "Unassigned", None, None, 0.5),
            (2025, "454", "service", "Seniors", CLUB, "Club", 2),
            (2025, "454", "service", "Unassigned", HOME, "Club", 0.5),
            (2025, "454", "total", None, None, None, 2.5),
        ],
    ),
    "waitlist_ageing": ("true", [(YEAR_END, CLUB, "On Waitlist", 1, 10, 10, 10)]),
    "worker_caseload": ("true", [("W1", MAY[1], 2, 3 / 31, 2, MAY[5])]),
    "unlisted_accounts": (
        f"left({ACCOUNT}, 3) IN ('248', '401', '455', '855')",
        [
            (CLUB, "248 80 16", 1, 1, 0, MAY[9], MAY[9]),
            (CLUB, "248 80 NA", 2, 3, 0, MAY[2], MAY[5]),
            (ALL, "855 25 54", 1, None, 1, MAY[5], MAY[5]),
            (ALL, "855 80 52", 1, None, 1, MAY[5], MAY[5]),
        ],
    ),
    "counting_rule_comparison": ("true", [(2025, CLUB, 1, 2, 1, 1, 0)]),
    "visits_outside_enrollment": (
        "true",
        [
            (4, "Ann", CLUB, MAY[2], None, MAY[4]),
            (5, "Cy", CLUB, MAY[9], None, None),
            (6, "Ann", CLUB, MAY[9], MAY[6], None),
        ],
    ),
    "first_visit_after_admission": (
        "true",
        [
            ("A1", "Ann", CLUB, "Club", MAY[4], MAY[5], 1, 1),
            ("B1", "Ben", HOME, "Club", MAY[5], MAY[5], 10, 0),
        ],
    ),
    "late_entry_restatement": (
        "true",
        [(JUNE_30, HOME, 1, 1, 1, 1), (JUNE_30, CLUB, 4, 5, 1, 2)],
    ),
    "unreported_statistics": (
        "statistic = '401' AND quarter_end BETWEEN '2025-03-31' AND '2025-09-30'",
        [
            (date(2025, 3, 31), HOME, "401", None),
            (date(2025, 9, 30), HOME, "401", JUNE_30),
        ],
    ),
    "individuals_overcount": ("statistic = '855'", [(2025, ALL, "855", 2, 2, 0)]),
    "client_year_summary": (
        "true",
        [(2025, "Ann", 2, 3, 4, 3, 1, CLUB, 1)]
        + [
            (2025, "Ben", 1, 11, 1, 0.5, 1, HOME, 2),
            (2025, "Cy", 0, 0, 1, 0.5, 1, CLUB, 2),
        ],
    ),
    "referral_outcomes": (
        f"{CENTRE} = '{CLUB}'",
        [(JUNE_30, CLUB, "admitted", 1, 1, 3), (YEAR_END, CLUB, "open", 1, 1, 10)],
    ),
    "length_of_stay_curve": ("true", [(HOME, 1, 1, 1, 0, 0), (CLUB, 2, 1, 1, 0, 0)]),
    "activity_audit_trail": (
        "outcome <> 'counted' OR row_seq = 5",
        [
            (1, "attendance_days", MAY[5], CLUB, "superseded", None, None, 2),
            (3, "group_sessions", MAY[5], CLUB, "superseded", None, None, 2),
            (5, "meals_delivered", MAY[9], CLUB, "counted", "248 80 12", 2, None),
            (7, None, MAY[5], CLUB, "too_short", None, None, None),
            (8, None, MAY[5], CLUB, "not_completed", None, None, None),
            (9, None, MAY[5], CLUB, "not_reportable", None, None, None),
        ],
    ),
}


def test_client_of_two_centres_appears_in_readmission_idle_and_shared_reports(
    spark, tmp_path
):
    stays = [
        ("FIRST", CLUB, "2025-04-01", "2025-05-01"),
        ("BETWEEN", HOME, "2025-05-04", "2025-06-01"),
        ("AGAIN", CLUB, "2025-05-21", None),
    ]
    services = [
        make_status_row("Active", start, enrollment_id, "Dee", centre)
        for enrollment_id, centre, start, _ in stays
    ]
    services += [
        make_status_row("Inactive", end, enrollment_id, "Dee", centre)
        for enrollment_id, centre, _, end in stays[:2]
    ]
    data_dir = write_tables(
        tmp_path,
        participants=[person("Dee"), person("Eli")],
        services=[*services, make_status_row("Active", "2025-04-01", "RECENT", "Eli")],
        activities=[
            make_contact_row("2025-05-10", participant="Dee", centre=HOME),
            make_contact_row("2025-10-02", participant="Dee"),
            make_contact_row("2025-10-03", participant="Eli"),
        ],
        statistical_codes=make_code_rows(CLUB, "455") + make_code_rows(HOME, "455"),
    )
    jobs = discover_jobs()
    assert values(jobs["readmissions"](spark, data_dir)) == [
        ("BETWEEN", "Dee", HOME, date(2025, 6, 1), True, None, None, None, None),
        ("FIRST", "Dee", CLUB, MAY[1], False, "BETWEEN", HOME, 3, 20),
    ]
    expected_idle = [
        ("AGAIN", "Dee", CLUB, "Club", None, MAY[21], date(2025, 10, 2), 90)
    ]
    assert values(jobs["idle_enrollments"](spark, data_dir)) == expected_idle
    assert values(jobs["shared_clients"](spark, data_dir)) == [
        (2025, HOME, CLUB, 1, 2, 1, 0.5)
    ]


@pytest.mark.parametrize("name", EXPECTED_STATISTICS)
def test_statistic_returns_expected_values_at_both_grains(run, name):
    expected = [
        (grain, *row)
        for grain in ("centre", "service")
        for row in EXPECTED_STATISTICS[name]
    ]
    assert values(run(name), GRAIN, DATE, ACCOUNT, VALUE) == expected


@pytest.mark.parametrize("name", EXPECTED_PERSON_ROWS)
def test_statistic_returns_expected_participants_at_each_grain(run, name):
    assert values(run(name), DATE, ACCOUNT, PARTICIPANT) == sorted(
        EXPECTED_PERSON_ROWS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_analysis_returns_expected_rows(run, name):
    condition, expected = EXPECTED_RESULTS[name]
    assert values(run(name).filter(condition)) == [
        pytest.approx(row) for row in expected
    ]
