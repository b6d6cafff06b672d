"""Completed contacts: visits with registered people and interactions with unregistered people."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_TYPE,
    CENTRE,
    MINUTES,
    PARTICIPANT,
    SETTING,
    STAFF,
    UNITS,
)
from caretally.functions.accounts import MEALS_CENTRE, TRANSPORT_CENTRE
from caretally.options import ReportOptions
from caretally.tables.funding import is_funded, is_reportable

UNREGISTERED = "Unregistered"
COMPLETED = "Completed"

INDIVIDUAL = "Individual"
GROUP = "Group"

IN_PERSON = "Face-to-face"
VIRTUAL = "Face-to-face Virtual"
REMOTE = "Non-face-to-face"
VISIT_TYPES = (IN_PERSON, VIRTUAL, REMOTE, "Assessment", "Meal delivery")

DIRECT_CARE = "direct_care"

# A visit must last longer than this to be counted.
SHORT_VISIT_MINUTES = 5


def is_registered() -> Column:
    """Return whether the contact is with a person who has a client file."""
    return F.col(PARTICIPANT) != UNREGISTERED


def is_individual() -> Column:
    """Return whether the contact is one-to-one."""
    return F.col(SETTING) == INDIVIDUAL


def is_group() -> Column:
    """Return whether the contact is an attendance at a group session."""
    return F.col(SETTING) == GROUP


def is_direct_care() -> Column:
    """Return whether the contact is direct care in any mode: in person, virtual or remote."""
    return F.col(ACTIVITY_TYPE).contains("ace-to-face")


def get_completed_contacts(activities: DataFrame) -> DataFrame:
    """Return completed registered visits and unregistered interactions in a single scan."""
    return with_adjusted_durations(
        activities.filter(is_completed() & is_reported_contact())
    )


def is_completed() -> Column:
    """Return whether the activity was completed."""
    return F.col("activity_status") == COMPLETED


def is_reported_contact() -> Column:
    """Return whether the activity is a reportable visit or a funded unregistered contact."""
    is_visit = is_reportable() & (
        F.col(ACTIVITY_TYPE).isin(*VISIT_TYPES)
        | is_group()
        | (F.col(CENTRE) == MEALS_CENTRE)
    )
    return (is_registered() & is_visit) | (~is_registered() & is_funded())


def with_adjusted_durations(activities: DataFrame) -> DataFrame:
    """Adjust activity durations for reporting and replace NaN values with null.

    A registered person's ride recorded below the minimum duration is extended so that it counts.
    A visit with a null centre may or may not be a ride, so its duration is set to null.
    """
    centre = F.col(CENTRE)
    minutes = F.col(MINUTES)
    registered = is_registered()
    is_short_ride = (centre == TRANSPORT_CENTRE) & (minutes < SHORT_VISIT_MINUTES)
    adjusted_minutes = (
        F.when(~registered, minutes)
        .when(is_short_ride, SHORT_VISIT_MINUTES + 1)
        .when(centre.isNotNull(), minutes)
    )
    nan_to_null_cols = {
        name: F.expr(f"nanvl({name}, NULL)") for name in (MINUTES, UNITS, STAFF)
    }
    return activities.withColumns(nan_to_null_cols).withColumn(
        MINUTES, adjusted_minutes
    )


def filter_countable_contacts(contacts: DataFrame, options: ReportOptions) -> DataFrame:
    """Filter out registered visits that are too short, unless the options count all visits."""
    return contacts.filter(is_countable(options))


def is_countable(options: ReportOptions) -> Column:
    """Return whether the contact is long enough to count.

    Rides, unregistered contacts and visits with no recorded duration always count.
    """
    if options.fc_450_version == "verB":
        return F.lit(True)
    minutes = F.col(MINUTES)
    has_countable_duration = (
        (minutes > SHORT_VISIT_MINUTES) | (minutes == 0) | minutes.isNull()
    )
    return (
        has_countable_duration | (F.col(CENTRE) == TRANSPORT_CENTRE) | ~is_registered()
    )
