"""Constants and column expressions for the funder's centre and account codes.

A centre code is a fixed-position string such as ``72 5 82 14``. An account code such as
``455 80 20`` has three segments: the statistic, the recipient type and a detail such as the age band.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, CENTRE, STATISTIC
from caretally.functions.cases import map_by_upper_bound, map_by_value

# Centres that are special cases in the funder's rules.
ORGANIZATION_CENTRE = "82 9 90"
REFERRAL_DESK_CENTRE = "72 5 70 10"
MEALS_CENTRE = "72 5 82 10"
TRANSPORT_CENTRE = "72 5 82 14"
ASSISTED_LIVING_CENTRE = "72 5 82 45"

# Recipient codes. Mental health includes addictions.
MENTAL_HEALTH = "25"
RESIDENTIAL = "45"
SUPPORT = "80"

# Placeholder for a null part of an account code, key or list.
MISSING = "NA"

# Duration codes, keyed by inclusive upper bound in minutes.
DURATION_CODES = {5: "99", 30: "01", 60: "02", 120: "03", 300: "04"}

# The special needs that the funder has a code for.
NEED_CODES = {
    "Physical Disability": "10",
    "Cognitive Impairment": "15",
    "Frail And-or Elderly": "20",
    "High Risk Senior": "22",
    "Living With Effects Of HIV-AIDS": "25",
}

UNKNOWN_REASON = "90"


def concat_with_na(separator: str, *parts: Column | str) -> Column:
    """Concatenate columns and string literals, replacing nulls with ``NA`` to preserve positions."""
    part_cols = [
        F.lit(part) if isinstance(part, str) else F.coalesce(part, F.lit(MISSING))
        for part in parts
    ]
    return F.concat_ws(separator, *part_cols)


def account(
    statistic: Column | str, recipient: Column | str, detail: Column | str
) -> Column:
    """Build an account code from its three segments. Strings are treated as literals."""
    return concat_with_na(" ", statistic, recipient, detail)


def extract_statistic() -> Column:
    """Return the first segment of the account code, aliased as ``statistic``."""
    return F.substring_index(ACCOUNT, " ", 1).alias(STATISTIC)


def recipient_code(centre: Column | str = CENTRE) -> Column:
    """Return 45 for residential and 25 for other mental health centres, otherwise 80 (even for null)."""
    is_residential = F.substring(centre, 6, 2) == "40"
    return F.when(
        _is_mental_health(centre),
        F.when(is_residential, RESIDENTIAL).otherwise(MENTAL_HEALTH),
    ).otherwise(SUPPORT)


def sector(centre: Column | str = CENTRE) -> Column:
    """Return 25 for all mental health centres, including residential ones, otherwise 80."""
    return F.when(_is_mental_health(centre), MENTAL_HEALTH).otherwise(SUPPORT)


def duration_code(minutes: Column) -> Column:
    """Return a contact's duration code: 00 if the duration is null or zero, 99 if it is too short."""
    return F.when(minutes.isNull() | (minutes == 0), "00").otherwise(
        map_by_upper_bound(minutes, DURATION_CODES).otherwise("05")
    )


def need_code(need: Column) -> Column:
    """Return the code for a special need, or null if the funder does not list it."""
    return map_by_value(need, NEED_CODES)


def reason_code(reason: Column | str) -> Column:
    """Return the two leading Unicode digits of a discharge reason, or 90 if they are missing."""
    code = F.substring(reason, 1, 2)
    return F.when(code.rlike(r"\p{Nd}{2}"), code).otherwise(UNKNOWN_REASON)


def _is_mental_health(centre: Column | str) -> Column:
    return F.substring(centre, 9, 2).isin("76", "78")
