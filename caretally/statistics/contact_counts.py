"""Contact-based statistics: meals, visits, hours, attendances, sessions and assessments.

Most are additive over contacts. The rest are deduplicated so that a unit, such as a person or a
group session, counts once per day regardless of how many contacts it had.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    ACTIVITY_DATE,
    ACTIVITY_TYPE,
    AGE_CODE,
    CENTRE,
    DATE,
    MINUTES,
    PARTICIPANT,
    ROW_SEQ,
    SESSION,
    STAFF,
    UNITS,
)
from caretally.functions.accounts import (
    MENTAL_HEALTH,
    REFERRAL_DESK_CENTRE,
    SUPPORT,
    account,
    duration_code,
    concat_with_na,
    recipient_code,
    sector,
)
from caretally.functions.cases import map_by_substring, map_by_upper_bound, map_by_value
from caretally.functions.fixed_width import (
    encode_as_numbers,
    decode_to_text,
    min_by_rank,
)
from caretally.operators.grains import CENTRE_AND_SERVICE, SCOPE, Grains, explode_grains
from caretally.operators.joins import union_all
from caretally.operators.partitioning import repartition_evenly
from caretally.options import ReportOptions
from caretally.statistics.rules import (
    AMOUNT,
    RULE,
    Rule,
    sum_by_statistic_keys,
    match_rules,
    select_by_rule,
)
from caretally.tables.contacts import (
    IN_PERSON,
    REMOTE,
    VIRTUAL,
    filter_countable_contacts,
    is_direct_care,
    is_group,
    is_individual,
    is_registered,
)
from caretally.tables.funding import CentreLookup
from caretally.tables.report_tables import ReportTables

UNIT = "unit"
PREFERENCE = "preference"

# Deduplication priority by contact type; the lowest rank is kept.
MODE_RANKS = {IN_PERSON: 1, VIRTUAL: 2}
OTHER_MODE_RANK = 3

# Meal codes by keyword in the sub-service name.
HOT_MEAL = "12"
FROZEN_MEAL = "14"
SIDE_DISH = "16"
MEAL_CODES = {
    "Hot": HOT_MEAL,
    "Cold": HOT_MEAL,
    "Frozen": FROZEN_MEAL,
    "Soup": SIDE_DISH,
    "Dessert": SIDE_DISH,
    "Side": SIDE_DISH,
}

# In-person group session codes by maximum duration in minutes.
SESSION_LENGTH_CODES = {60: "20", 120: "30", 300: "40"}

# Outcome codes by the text that follows the heading in an assessment note.
ASSESSMENT_HEADING = "Assessment Complete/Outcome"
ADMITTED_OUTCOME = "12"
OUTCOME_CODES = {
    "Eligible In-Home – Client Declined": "11",
    "Eligible In-Home – Admitted": ADMITTED_OUTCOME,
    "Eligible – Adult Day": "21",
    "Eligible – Supportive Housing": "22",
    "Eligible – Enhanced Respite": "23",
    "Eligible In-Home – Other Organizations": "29",
}


@dataclass(frozen=True, kw_only=True)
class OnceADayRule(Rule):
    """A rule that deduplicates contacts by day and ``unit``, keeping the highest-priority one.

    Duplicates may have different accounts but must have the same amount.
    """

    unit: Column


def meals_delivered() -> Rule:
    """Build the rule for 248: meals delivered, classified as hot, frozen or side dish."""
    return Rule(
        listed_as=("248",),
        takes=is_registered(),
        account=account(
            "248",
            SUPPORT,
            map_by_substring(F.col("service_sub_service_name"), MEAL_CODES),
        ),
        amount=F.col(UNITS),
    )


def provider_interactions() -> Rule:
    """Build the rule for 265: individual contacts multiplied by staff count, by duration bucket."""
    return Rule(
        listed_as=("265",),
        takes=_is_individual_visit(),
        account=account("265", recipient_code(), duration_code(F.col(MINUTES))),
        amount=F.col(UNITS) * F.col(STAFF),
    )


def provider_group_interactions() -> OnceADayRule:
    """Build the rule for 266: staff at group sessions.

    If a session's rows record different staff counts, each distinct count is added.
    """
    duration_bucket = duration_code(F.col(MINUTES))
    return OnceADayRule(
        listed_as=("266",),
        takes=is_group(),
        account=account("266", "00", duration_bucket),
        amount=F.col(STAFF),
        unit=_build_session_key(duration_bucket, F.col(STAFF).cast("string")),
    )


def mental_health_visits() -> OnceADayRule:
    """Build the rule for 450 and 451 in non-residential mental health: one visit per person-day."""
    return OnceADayRule(
        listed_as=("450", "451"),
        takes=_is_individual_visit() & (recipient_code() == MENTAL_HEALTH),
        account=_visit_account(MENTAL_HEALTH),
        amount=F.lit(1.0),
        unit=F.col(PARTICIPANT),
    )


def support_service_visits() -> Rule:
    """Build the rule for 450 and 451 in support services: total units of individual contact."""
    return Rule(
        listed_as=("450", "451"),
        takes=_is_individual_visit() & (sector() == SUPPORT),
        account=_visit_account(SUPPORT),
        amount=F.col(UNITS),
    )


def unidentified_interactions(options: ReportOptions) -> Rule:
    """Build the rule for 452: individual contacts with unregistered people."""
    return Rule(
        listed_as=("452",),
        takes=~is_registered() & is_individual(),
        account=account("452", _unregistered_recipient_code(options), "00"),
        amount=F.col(UNITS),
    )


def hours_of_care() -> Rule:
    """Build the rule for 454: hours of direct care, by the age code in the source data."""
    return Rule(
        listed_as=("454",),
        takes=is_registered() & is_direct_care(),
        account=account("454", recipient_code(), F.col(AGE_CODE)),
        amount=F.col(MINUTES) / 60,
    )


def attendance_days() -> OnceADayRule:
    """Build the rule for 483 and 484: one individual or group attendance per person-day."""
    activity_type = F.col(ACTIVITY_TYPE)
    statistic_code = map_by_value(
        activity_type, {IN_PERSON: "483", VIRTUAL: "483", REMOTE: "484"}
    )
    mode_code = map_by_value(
        activity_type, {IN_PERSON: "1", VIRTUAL: "3", REMOTE: "0"}
    ).when(is_group(), "1")
    return OnceADayRule(
        listed_as=("483", "484"),
        takes=is_registered() & is_direct_care(),
        account=account(
            statistic_code,
            recipient_code(),
            _age_and_mode_code(mode_code.otherwise("0")),
        ),
        amount=F.lit(1.0),
        unit=F.col(PARTICIPANT),
    )


def group_attendance(options: ReportOptions) -> Rule:
    """Build the rule for 491: group attendance.

    A registered person counts as one attendance; an unregistered row holds a headcount.
    """
    registered = is_registered()
    return Rule(
        listed_as=("491",),
        takes=is_group(),
        account=F.when(registered, account("491", recipient_code(), "20")).otherwise(
            account("491", _unregistered_recipient_code(options), "10")
        ),
        amount=F.when(registered, 1.0).otherwise(F.col(UNITS)),
    )


def group_sessions() -> OnceADayRule:
    """Build the rule for 492: group sessions, classified as virtual or by duration.

    A session whose rows fall into different categories counts once in each.
    """
    minutes = F.col(MINUTES)
    category_code = (
        F.when(F.col(ACTIVITY_TYPE) == VIRTUAL, "11")
        .when(minutes.isNull(), "10")
        .otherwise(map_by_upper_bound(minutes, SESSION_LENGTH_CODES).otherwise("50"))
    )
    return OnceADayRule(
        listed_as=("492",),
        takes=is_group(),
        account=account("492", "00", category_code),
        amount=F.lit(1.0),
        unit=_build_session_key(category_code),
    )


def assessment_outcomes() -> Rule:
    """Build the rule for 512: completed assessments. Unrecognized outcomes default to admitted."""
    note = F.col("activity_assessment")
    codes_by_phrase = {
        f"{ASSESSMENT_HEADING} – {label}": code for label, code in OUTCOME_CODES.items()
    }
    outcome_code = map_by_substring(note, codes_by_phrase).otherwise(ADMITTED_OUTCOME)
    return Rule(
        listed_as=("512",),
        takes=is_registered() & note.contains(ASSESSMENT_HEADING),
        account=account("512", recipient_code(), outcome_code),
        amount=F.lit(1.0),
    )


def get_additive_rules(options: ReportOptions) -> list[Rule]:
    """Return the rules that sum all matching contacts without deduplication."""
    return [
        meals_delivered(),
        provider_interactions(),
        support_service_visits(),
        unidentified_interactions(options),
        hours_of_care(),
        group_attendance(options),
        assessment_outcomes(),
    ]


def get_once_a_day_rules() -> list[OnceADayRule]:
    """Return the rules that count each person or session once per day."""
    return [
        provider_group_interactions(),
        mental_health_visits(),
        attendance_days(),
        group_sessions(),
    ]


def count_contacts(
    tables: ReportTables, *rules: Rule, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Compute daily values for the given rules, using one scan per rule type."""
    contacts_df = filter_countable_contacts(tables.contacts, tables.options)
    count_dfs = []
    if additive_rules := [rule for rule in rules if not isinstance(rule, OnceADayRule)]:
        count_dfs.append(
            sum_by_statistic_keys(
                explode_grains(
                    book_contacts(contacts_df, additive_rules, tables.centres), grains
                )
            )
        )
    if once_a_day_rules := [rule for rule in rules if isinstance(rule, OnceADayRule)]:
        count_dfs.append(
            count_best_candidates(
                book_candidates(contacts_df, once_a_day_rules, tables.centres), grains
            )
        )
    return union_all(count_dfs)


def book_contacts(
    contacts_df: DataFrame, rules: Sequence[Rule], centres: CentreLookup
) -> DataFrame:
    """Return one row per contact and matching rule, with its date, account and amount."""
    return match_rules(contacts_df, rules, centres).withColumns(
        {
            DATE: F.col(ACTIVITY_DATE),
            ACCOUNT: select_by_rule(rule.account for rule in rules),
            AMOUNT: select_by_rule(rule.amount for rule in rules),
        }
    )


def book_candidates(
    contacts_df: DataFrame, rules: Sequence[OnceADayRule], centres: CentreLookup
) -> DataFrame:
    """Apply the rules and add the deduplication key (``unit``) and sort key (``preference``).

    The lowest ``preference`` is preferred: in-person contacts first, then virtual, then all others.
    Ties are broken by position in the export.
    """
    mode_rank = map_by_value(F.col(ACTIVITY_TYPE), MODE_RANKS).otherwise(
        OTHER_MODE_RANK
    )
    return book_contacts(contacts_df, rules, centres).withColumns(
        {
            UNIT: select_by_rule(rule.unit for rule in rules),
            PREFERENCE: F.struct(mode_rank.alias("mode"), ROW_SEQ),
        }
    )


def count_best_candidates(candidates_df: DataFrame, grains: Grains) -> DataFrame:
    """Keep the highest-priority candidate per unit and day at each grain, then sum the amounts.

    An account is at most twelve bytes and is encoded as two numbers to avoid a sort-based
    aggregation. With multiple grains, rows are shuffled by day and unit before being exploded.
    """
    account_parts = dict(
        zip(
            ("account_head", "account_tail"), encode_as_numbers(ACCOUNT, 2), strict=True
        )
    )
    preference = F.col(PREFERENCE)
    mode_ranks = [*MODE_RANKS.values(), OTHER_MODE_RANK]
    rank_args = preference["mode"], mode_ranks, preference[ROW_SEQ]
    encoded_df = candidates_df.withColumns(account_parts)
    deduplicated_df = (
        explode_grains(
            (
                repartition_evenly(encoded_df, DATE, UNIT)
                if len(grains) > 1
                else encoded_df
            ),
            grains,
        )
        .groupBy(DATE, UNIT, RULE, AMOUNT, *SCOPE)
        .agg(
            decode_to_text(
                *(min_by_rank(part, *rank_args) for part in account_parts)
            ).alias(ACCOUNT)
        )
    )
    return sum_by_statistic_keys(deduplicated_df)


def _is_individual_visit() -> Column:
    return is_registered() & is_individual() & is_direct_care()


def _visit_account(recipient: str) -> Column:
    activity_type = F.col(ACTIVITY_TYPE)
    statistic_code = map_by_value(
        activity_type, {IN_PERSON: "450", VIRTUAL: "450", REMOTE: "451"}
    )
    return account(
        statistic_code,
        recipient,
        _age_and_mode_code(F.when(activity_type == VIRTUAL, "1").otherwise("0")),
    )


def _age_and_mode_code(mode_code: Column) -> Column:
    return concat_with_na("", F.substring(AGE_CODE, 1, 1), mode_code)


def _unregistered_recipient_code(options: ReportOptions) -> Column:
    """Return 65 for the mental health sector and 60 for the support sector."""
    is_mental_health = sector() == MENTAL_HEALTH
    if options.ir_version == "verCMHA":
        is_mental_health |= F.col(CENTRE) == REFERRAL_DESK_CENTRE
    return F.when(is_mental_health, "65").otherwise("60")


def _build_session_key(*attributes: Column) -> Column:
    """Build a composite key from the given attributes and the session ID.

    A null ID adds no separator, so it stays distinct from every non-null ID.
    """
    return F.concat_ws("|", concat_with_na("|", *attributes), SESSION)
