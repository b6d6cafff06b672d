"""Display names and target categories derived from the funder's code table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.cases import map_by_substring

# (regex, replacement) pairs that turn the funder's centre names into display names, applied in order.
NAME_REPLACEMENTS = (
    ("Case Management {0,2}/Supportive Counselling & Services ", "Case Management "),
    ("MH Services", "Mental Health"),
    ("COM Clinic/Program – ", ""),
    ("COM IH Health Care - ", ""),
    ("COM Res. – Mental Health – ", ""),
    ("COM Res. – Addictions – ", "Res. "),
    ("CSS IH & CS - Case Management", "Case Management – CSS"),
    ("CSS IH & CS - ", ""),
    ("CCS IH & CS - ", ""),
    ("COM ", ""),
    ("CSS ", ""),
    ("Health Prom. Educ ", "Health Promotion/Education "),
    ("Health Prom/Educ. ", "Health Promotion/Education "),
    ("[-–]", " – "),
)

# Funding targets by account code substring. If several match, the last entry takes precedence.
TARGET_CATEGORIES = {
    "248": "Meals Delivered-Combined",
    "266 00": "Service Provider Group Interactions",
    "265": "Service Provider Interactions",
    "403": "Inpatient/Resident Days",
    "450": "Visits",
    "451": "Visits",
    "452": "Not Uniquely Identified Service Recipient Interactions",
    "453": "Hours of Care",
    "454": "Hours of Care",
    "455": "Individuals Served by Functional Centre",
    "492 00": "Group Sessions",
    "483": "Attendance Days",
    "491": "Group Participant Attendances",
}


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def display_name(centre_name: Column | str) -> Column:
    """Format a centre name: strip sector prefixes, expand abbreviations and normalize dashes."""
    for pattern, replacement in NAME_REPLACEMENTS:
        centre_name = F.regexp_replace(centre_name, f"(?s){pattern}", replacement)
    return normalize_whitespace(centre_name)


def target_category(account_category: Column) -> Column:
    """Return the funding target that an account category counts towards, or null if there is none."""
    return map_by_substring(account_category, dict(reversed(TARGET_CATEGORIES.items())))
