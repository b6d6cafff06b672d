"""Generate synthetic test exports with frequent nulls, ties, boundary values and hot keys."""

import random
from datetime import UTC, date, datetime, timedelta

CENTRES = [
    "72 5 82 10",
    "72 5 82 14",
    "72 5 82 45",
    "72 5 70 10",
    "72 5 10 76",
    "73 5 10 78",
    "72 5 40 76",
]
EDGE_CASE_CENTRES = ["71 5 82 58", "72 5 82 10 ", "72", "", None]
ACCOUNTS = (
    "248 80 12, 248 80 16, 265 80 01, 266 00 01, 401 45 40, 403 45 40, 406 80 20, 406 99 10, "
    "407 99 10, 410 45 40, 450 80 40, 451 25 40, 452 60 00, 454 80 40, 455 80 40, 455 80 20, "
    "483 80 41, 484 80 40, 489 80 40, 491 80 20, 492 00 20, 506 80 40, 512 80 12, 513 80 90, "
    "950 80 10, 955 80 10"
).split(", ")
SERVICE_IDS = ["S1"] * 12 + ["S2--80"] * 5 + ["S3--99", "S4--80--99", None]
SERVICE_NAMES = ["Club", "Club", "Club", ' Côte, "East"\nWing ', "NA", "", None]
STATUSES = (
    ["Active"] * 30
    + ["Inactive"] * 22
    + ["On Waitlist", "Waiting for Assessment"] * 14
    + ["On Hold", "Waiting for Service Initiation", "active", None] * 3
    + ["Not Admitted"]
)
REASONS = ["10 - moved", "32", "3", " 12", "٤٥ other digits", 'a, "b"\r\nc', "", None]
AGE_CODES = ["40"] * 12 + ["20"] * 4 + ["60", "90", "", None]
NEEDS = [
    "Physical Disability",
    "High Risk Senior",
    "Low Vision",
    "high risk senior",
    "",
    None,
]
LANGUAGES = ["French", "French", "French ", "English", None]
BIRTH_DATES = [
    date(1959, 5, 15),
    date(1958, 10, 1),
    date(1960, 2, 29),
    date(2007, 3, 31),
    date(2008, 2, 29),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2030, 1, 1),
    date(1900, 1, 1),
    None,
]
ACTIVITY_TYPES = ["Face-to-face", "Face-to-face Virtual", "Non-face-to-face"] * 2 + [
    "face-to-face",
    "Assessment",
    "Meal delivery",
    "Travel",
    None,
]
MINUTES = [
    -1,
    0,
    4,
    5,
    5.5,
    30,
    30,
    31,
    60,
    60.5,
    120,
    121,
    300,
    301,
    float("nan"),
    None,
]
OUTCOME = "Assessment Complete/Outcome"
NOTES = [
    f"{OUTCOME} – Eligible – Adult Day\n{OUTCOME} – Eligible In-Home – Client Declined",
    f"{OUTCOME} – Eligible In-Home – Admitted",
    f"{OUTCOME} – Eligible – Adult Day",
    f"{OUTCOME} – Eligible – Supportive Housing",
    f"{'notes ' * 900}{OUTCOME} – Eligible – Enhanced Respite",
    f"{OUTCOME} – Eligible In-Home – Other Organizations",
    f"{OUTCOME} - Eligible - Adult Day",
    "not complete",
    None,
]
BOUNDARY_DATES = [
    date(2024, 4, 1),
    date(2024, 6, 30),
    date(2025, 2, 28),
    date(2025, 3, 31),
    date(2025, 5, 15),
    date(2025, 10, 1),
    date(2026, 1, 1),
]


def generate_edge_case_tables(seed):
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    participant_ids = ["WALK-IN", "", *(f"P{i}" for i in range(70))]

    def random_date():
        if rng.random() < 0.05:
            return None
        if rng.random() < 0.5:
            return choice(BOUNDARY_DATES) + timedelta(days=rng.randint(-2, 2))
        return date(2023, 10, 1) + timedelta(days=rng.randrange(860))

    def random_timestamp():
        month_start = datetime(2025, choice([3, 7, 10]), 1, tzinfo=UTC)
        return month_start + timedelta(microseconds=choice([-1, 0, 10**12]))

    def random_participant_id():
        return (
            choice(participant_ids)
            if rng.random() < 0.6
            else choice(["WALK-IN"] * 6 + ["NO FILE", None])
        )

    def random_service():
        return {
            "service_id": choice(SERVICE_IDS),
            "service_name": choice(SERVICE_NAMES),
            "funder_service_code": choice(CENTRES * 4 + EDGE_CASE_CENTRES),
        }

    def generate_enrollment_rows(enrollment_id, num_rows):
        shared_fields = {"participant_id": random_participant_id(), **random_service()}
        for _ in range(num_rows):
            mismatched_fields = {
                "participant_id": random_participant_id(),
                **random_service(),
            }
            yield {
                **(shared_fields if rng.random() < 0.85 else mismatched_fields),
                "service_enrollment_id": enrollment_id,
                "service_status": choice(STATUSES if num_rows < 10 else STATUSES[:-1]),
                "service_status_start_date": random_date(),
                "service_decision_date": random_date(),
                "service_status_reason": choice(REASONS),
                "participant_funder_age_group_code": choice(AGE_CODES),
                "service_worker_id": choice(["W1", "W2", "W2 ", None]),
                "service_first_direct_activity": random_date(),
                "entered_at": random_timestamp(),
            }

    def random_activity():
        return {
            **random_service(),
            "participant_id": (
                random_participant_id() if rng.random() < 0.85 else "Unregistered"
            ),
            "service_sub_service_name": choice(
                ["Hot Side", "Cold", "Frozen", "Soup", "hot", None]
            ),
            "activity_date": random_date(),
            "activity_status": choice(["Completed"] * 15 + ["completed", None]),
            "activity_type": choice(ACTIVITY_TYPES),
            "activity_individual_group": choice(
                ["Individual"] * 4 + ["Group"] * 3 + [None]
            ),
            "activity_group_id": choice(["G1", "G2", "NA", "", None]),
            "activity_duration": choice(MINUTES),
            "activity_count": choice([1, 1, 2, 0.5, -1, float("nan"), None]),
            "activity_worker_count": choice([1, 1, 2, 0, float("nan"), None]),
            "activity_assessment": choice(NOTES),
            "participant_funder_age_group_code": choice(AGE_CODES),
            "participant_ohrs_special_needs": choice(NEEDS),
            "participant_preferred_language": choice(LANGUAGES),
            "entered_at": random_timestamp(),
        }

    def simulate_export(rows):
        """Duplicate 10% of the rows and assign shuffled, non-contiguous ``row_seq`` values."""
        rows = rows + rng.sample(rows, len(rows) // 10)
        row_seqs = rng.sample(range(-50, 5 * len(rows)), len(rows))
        return [
            {**row, "row_seq": row_seq}
            for row, row_seq in zip(rows, row_seqs, strict=True)
        ]

    enrollment_sizes = {
        "E-HOT": 200,
        **{f"E{i}": rng.randint(1, 5) for i in range(500)},
    }
    client_files = [
        {
            "participant_id": participant_id,
            "participant_date_of_birth": choice(BIRTH_DATES),
            "participant_ohrs_special_needs": choice(NEEDS),
            "participant_preferred_language": choice(LANGUAGES),
        }
        for participant_id in participant_ids + participant_ids[:20]
    ]
    codes = [
        {
            "funder_service_code": centre,
            "funder_service_name": choice(
                ["COM Day-Club", 'CSS "A",\xa0 B\n–C ', "COM ", None]
            ),
            "funder_statistical_account_code": account,
            "funder_statistical_account_category": choice(
                [account] * 6 + ["455, 265", "NA", None]
            ),
        }
        for centre in [*CENTRES, "82 9 90", ""]
        for account in rng.sample(ACCOUNTS, 22)
    ]
    departments = ["Care", "Ärzte", "", None]
    mapping = [
        {**random_service(), "service_department": choice(departments)}
        for _ in range(40)
    ]
    targets = [
        {
            "fiscal_year": choice([2023, 2024, 2025, 2026, None]),
            "funder_service_code": choice([*CENTRES, None]),
            "funder_target_category": choice(
                [
                    "Visits",
                    "visits",
                    "Meals Delivered-Combined",
                    "Individuals Served by Functional Centre",
                    None,
                ]
            ),
            "target_value": choice([0, 10, 250, None]),
        }
        for _ in range(200)
    ]
    return {
        "participants": simulate_export(client_files),
        "services": simulate_export(
            [
                row
                for enrollment_id, n in enrollment_sizes.items()
                for row in generate_enrollment_rows(enrollment_id, n)
            ]
        ),
        "activities": simulate_export([random_activity() for _ in range(5000)]),
        "statistical_codes": simulate_export(codes),
        "functional_centre_mapping": simulate_export(mapping),
        "funding_targets": simulate_export(targets),
    }
