"""Report configuration: date range and counting rules."""

from dataclasses import dataclass
from datetime import date, timedelta

RULE_CHOICES = {
    "fc_450_version": ("verA", "verB"),
    "fc_455_version": ("verA", "verB", "verC"),
    "fc_506_version": ("verA", "verB"),
    "ir_version": ("verCMHA", "verCSS"),
}


@dataclass(frozen=True)
class ReportOptions:
    """Date range and counting rules for a report, validated on construction.

    Attributes:
        report_date: The date the source data was exported.
        census_start: The first day of the daily census.
        fc_450_version: ``verA`` excludes visits of five minutes or less. ``verB`` includes
            them, for systems that split a session's duration among its attendees.
        fc_455_version: Which participants count as served on a given day: ``verA`` enrolled
            and visited, ``verB`` visited, ``verC`` enrolled.
        fc_506_version: The source of the first service date: ``verA`` the enrollment,
            ``verB`` the recorded first contact.
        ir_version: Whether the referral desk reports unregistered participants under the
            mental health (``verCMHA``) or support sector (``verCSS``) code.
        debug: Limit the history to its last spells, for a quick test run.
        plain_csv: Write the count files as ``.csv``, for consumers that cannot read ``.csv.gz``.
    """

    report_date: date = date(2025, 12, 31)
    census_start: date = date(2024, 4, 1)
    fc_450_version: str = "verA"
    fc_455_version: str = "verA"
    fc_506_version: str = "verA"
    ir_version: str = "verCMHA"
    debug: bool = False
    plain_csv: bool = False

    def __post_init__(self) -> None:
        for rule, choices in RULE_CHOICES.items():
            if getattr(self, rule) not in choices:
                raise ValueError(
                    f"{rule} must be one of {choices}, not {getattr(self, rule)!r}"
                )
        if self.census_start > self.report_date:
            raise ValueError(
                f"census_start {self.census_start} is after report_date {self.report_date}"
            )

    @property
    def counting_rules(self) -> dict[str, str]:
        """The selected version of each of the four counting rules."""
        return {rule: getattr(self, rule) for rule in RULE_CHOICES}

    @property
    def open_end(self) -> date:
        """The default end date for open-ended spells: the day after the report date."""
        return self.report_date + timedelta(days=1)

    @property
    def served_needs_enrollment(self) -> bool:
        """Whether a participant must be enrolled on a given day to count as served."""
        return self.fc_455_version != "verB"

    @property
    def served_needs_visit(self) -> bool:
        """Whether a participant must have a visit on a given day to count as served."""
        return self.fc_455_version != "verC"


DEFAULT_OPTIONS = ReportOptions()
