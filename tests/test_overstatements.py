"""Hand-calculated cases where the report counts items that the funder's definitions exclude."""

from caretally.columns import ACCOUNT, DATE
from caretally.quality.queries import overstated_figures
from tests.support import (
    CLINIC_CENTRE,
    SUPPORT_CENTRE,
    make_contact_row,
    day,
    make_code_rows,
    read_csv_records,
    make_status_row,
    values,
    write_tables,
)


def make_attendance_row(group_id, participant_id, **columns):
    group_columns = {
        "activity_individual_group": "Group",
        "activity_group_id": group_id,
    }
    return make_contact_row(
        "2025-06-01", participant=participant_id, **group_columns, **columns
    )


def test_each_rule_flags_only_overstated_items(spark, tmp_path):
    assessment_fields = {
        "activity_assessment": "Assessment Complete/Outcome",
        "participant": "P7",
    }
    data_dir = write_tables(
        tmp_path,
        statistical_codes=make_code_rows(SUPPORT_CENTRE, "407 99 10", "492", "512"),
        services=[
            *(make_status_row("On Waitlist", "2025-01-01", p, p) for p in ("P1", "P2")),
            *(make_status_row("Active", "2025-01-11", p, p) for p in ("P1", "P2")),
            make_status_row("Waiting for Assessment", "2025-12-29", "P3", "P3"),
            make_status_row(
                "Inactive", "2025-01-11", "ON-ADMISSION", "P1", CLINIC_CENTRE
            ),
            *(
                make_status_row("Inactive", "2025-03-01", f"X{p}", p, CLINIC_CENTRE)
                for p in ("P2", "P4")
            ),
        ],
        activities=[
            make_contact_row("2025-01-11", participant="P1"),
            *(
                make_contact_row(visit_date, participant="P2")
                for visit_date in ("2025-01-10", "2026-01-01")
            ),
            *[make_attendance_row("ALONE", "P5")] * 2,
            make_attendance_row("PAIR", "P5"),
            make_attendance_row("PAIR", "Unregistered"),
            *[make_contact_row("2025-07-01", **assessment_fields)] * 3,
            *[make_contact_row(None, **assessment_fields)] * 2,
        ],
    )
    overstated_df = overstated_figures(spark, data_dir, output_dir=data_dir)

    assert values(overstated_df, "rule", DATE, ACCOUNT, "value", "cases", "excess") == [
        ("assessment_pending", day("2026-01-01"), "407 80 20", 3, 1, 3),
        ("closed_while_active", day("2025-03-01"), "511 25 90", 2, 1, 1),
        ("group_of_one", day("2025-06-01"), "492 00 20", 2, 1, 1),
        ("repeated_assessment", day("2025-07-01"), "512 80 12", 3, 2, 2),
        ("service_not_begun", day("2025-01-11"), "407 80 20", 20, 1, 10),
    ]
    items = read_csv_records(tmp_path / "overstated_items")
    flagged_ids = sorted(
        item["participant_id"] or item["activity_group_id"] for item in items
    )
    assert flagged_ids == ["ALONE", "P2", "P2", "P3", "P7", "P7"]
