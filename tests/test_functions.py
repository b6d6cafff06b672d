"""Boundary-value tests for column expressions."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from caretally.functions import accounts, ages, names, periods
from tests.support import day, session_settings


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input to its expected result.

    Each input is a single value or a tuple of arguments.
    """

    def assert_results(expression, input_type, expected):
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        result_cols = [
            expression(*(F.lit(value).cast(input_type) for value in args))
            for args in inputs
        ]
        assert (
            dict(zip(expected, spark.range(1).select(result_cols).first(), strict=True))
            == expected
        )

    return assert_results


def test_recipient_code_is_derived_from_centre(check):
    expected = {
        "72 5 82 14": "80",
        "72 5 40 62": "80",
        "72 5 10 76": "25",
        "72 5 12 78 16": "25",
        "72 5 40 76": "45",
        "725 40 76": "80",
        "72": "80",
        None: "80",
    }
    check(accounts.recipient_code, "string", expected)


def test_duration_buckets_include_upper_bound(check):
    expected = {
        None: "00",
        0: "00",
        -3: "99",
        5: "99",
        5.1: "01",
        30: "01",
        30.5: "02",
        60: "02",
    }
    expected |= {61: "03", 120: "03", 121: "04", 300: "04", 301: "05"}
    check(accounts.duration_code, "double", expected)


def test_reason_code_requires_two_leading_digits(check):
    expected = {
        "32 - moved": "32",
        "123": "12",
        "٤٥": "٤٥",
        "3": "90",
        " 32": "90",
        None: "90",
    }
    check(accounts.reason_code, "string", expected)


def test_account_code_preserves_position_of_missing_segment(check):
    expected = {"10": "955 80 10", "": "955 80 ", None: "955 80 NA"}
    check(lambda detail: accounts.account("955", "80", detail), "string", expected)


def test_age_bands(check):
    expected = {
        None: "90",
        -1: "90",
        0: "90",
        1: "60",
        17: "60",
        18: "40",
        65: "40",
        66: "20",
    }
    check(ages.age_band, "int", expected | {999: "20", 1000: "90"})


def test_sort_bands(check):
    expected = {
        None: 99,
        0: 99,
        1: 1,
        5: 1,
        6: 2,
        13: 3,
        18: 4,
        24: 4,
        25: 5,
        29: 5,
        30: 6,
    }
    check(ages.sort_band, "int", expected | {99: 19, 100: 20, 999: 20, 1000: 99})


@pytest.mark.parametrize(
    ("rule", "on", "age"),
    [
        ("feb28", "2023-02-27", 22),
        ("feb28", "2023-02-28", 23),
        ("feb28", "2024-02-28", 24),
        ("mar01", "2023-02-28", 22),
        ("mar01", "2024-02-29", 23),
        ("mar01", "2024-03-01", 24),
    ],
)
def test_whole_years_applies_leap_day_rule(check, rule, on, age):
    check(
        partial(ages.whole_years, leap_day_rule=rule), "date", {("2000-02-29", on): age}
    )


def test_unknown_leap_day_rule_is_rejected():
    with pytest.raises(ValueError, match="feb28"):
        ages.birthday_mmdd("born", "feb29")


def test_exact_age_does_not_increment_before_leap_day_in_leap_years(check):
    birth_date = "2000-02-29"
    expected = {
        (birth_date, "2023-02-28"): 23,
        (birth_date, "2024-02-28"): 23,
        (birth_date, "1999-12-31"): -1,
    }
    check(ages.birthdays_passed, "date", expected)


def test_exact_age_band_changes_day_after_birthday(check):
    bands = {
        "1960-05-10": "90",
        "1960-05-11": "60",
        "1977-05-10": "60",
        "1977-05-11": "40",
    }
    bands |= {"2025-05-10": "40", "2025-05-11": "20", None: "90"}
    check(
        ages.exact_age_band,
        "date",
        {("1960-05-10", as_of_date): band for as_of_date, band in bands.items()},
    )


def test_display_names(check):
    expected = {
        "CSS IH & CS - Case Management": "Case Management – CSS",
        "CSS IH & CS - Case Management Hub": "Case Management – Hub",
        "COM Res. – Addictions – Steady House": "Res. Steady House",
        "Case Management  /Supportive Counselling & Services MH Services": (
            "Case Management Mental Health"
        ),
        "COM Day-Club\xa0 East ": "Day – Club East",
        None: None,
    }
    check(names.display_name, "string", expected)


def test_last_listed_target_category_takes_precedence(check):
    expected = {
        "S451 calls": "Visits",
        "491 (see 492 00)": "Group Participant Attendances",
    }
    check(names.target_category, "string", expected | {"266 01": None, None: None})


def test_fiscal_year_starts_in_april(check):
    check(
        periods.fiscal_year,
        "date",
        {"2025-03-31": 2024, "2025-04-01": 2025, None: None},
    )


def test_utc_date_ignores_session_time_zone(spark, check):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        check(
            periods.utc_date,
            "timestamp",
            {datetime(2025, 7, 1, tzinfo=UTC): day("2025-07-01")},
        )


def test_quarter_ends_between_two_dates():
    quarter_ends = periods.quarter_ends_between(day("2024-09-30"), day("2025-06-29"))
    assert quarter_ends == [day("2024-09-30"), day("2024-12-31"), day("2025-03-31")]
