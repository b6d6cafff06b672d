"""Episode-based statistics: admissions, referrals, wait times, discharges and closed files."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACCOUNT,
    AGE_CODE,
    CENTRE,
    DATE,
    DECISION_DATE,
    FIRST_CONTACT,
    PARTICIPANT,
    REASON,
    RECIPIENT,
    STATUS,
    VALUE,
)
from caretally.functions.accounts import (
    ASSISTED_LIVING_CENTRE,
    MENTAL_HEALTH,
    ORGANIZATION_CENTRE,
    RESIDENTIAL,
    SUPPORT,
    UNKNOWN_REASON,
    account,
    reason_code,
    recipient_code,
)
from caretally.functions.aggregates import total
from caretally.operators.grains import CENTRE_AND_SERVICE, SCOPE, Grains, explode_grains
from caretally.operators.overlaps import (
    END,
    START,
    TIEBREAK,
    first_range_value,
    last_range_value,
)
from caretally.statistics.rules import (
    AMOUNT,
    RULE,
    Rule,
    sum_by_statistic_keys,
    applies,
    match_rules,
    select_by_rule,
)
from caretally.tables.episodes import (
    DECISION_TO_DISCHARGE_SPAN,
    DECISION_TO_END_SPAN,
    STATUS_SPAN,
    Span,
    days_waited,
    merge_spells,
)
from caretally.tables.history import ACTIVE, AWAITING_ASSESSMENT, INACTIVE, ON_WAITLIST
from caretally.tables.people import oldest_band_in_quarter
from caretally.tables.report_tables import ReportTables


@dataclass(frozen=True, kw_only=True)
class EpisodeRule(Rule):
    """A rule that merges matching spells into episodes and produces one row per episode.

    ``takes`` and ``span`` are evaluated per spell. ``date``, ``account`` and ``amount`` may use an
    episode's grouping keys and aggregates over its spells.
    """

    span: Span
    date: Column


def resident_admissions() -> EpisodeRule:
    """Build the rule for 401: admissions to residential centres."""
    return EpisodeRule(
        listed_as=("401",),
        takes=F.col(STATUS) == ACTIVE,
        span=STATUS_SPAN,
        date=F.min(START),
        account=_account_by_age("401"),
        amount=F.lit(1.0),
    )


def days_waited_for_service_rule() -> EpisodeRule:
    """Build the rule for 407: days on the waitlist, dated when the wait ends, for all centres."""
    return _days_waited_rule(ON_WAITLIST, listed_as=())


def days_waited_for_assessment() -> EpisodeRule:
    """Build the rule for 407: days from referral to decision, in the waitlist days account."""
    return _days_waited_rule(AWAITING_ASSESSMENT, listed_as=("407 99",))


def service_discharges() -> EpisodeRule:
    """Build the discharge rule: 410 by age for residents and 513 for everyone else.

    In support services, 513 is broken down by reason.
    """
    recipient = recipient_code()
    is_resident = (recipient == RESIDENTIAL) | (F.col(CENTRE) == ASSISTED_LIVING_CENTRE)
    reason = F.when(recipient == SUPPORT, first_range_value(REASON)).otherwise(
        UNKNOWN_REASON
    )
    return EpisodeRule(
        listed_as=("410", "513"),
        takes=F.col(STATUS) == INACTIVE,
        span=DECISION_TO_DISCHARGE_SPAN,
        date=first_range_value(END),
        account=F.when(is_resident, _account_by_age("410")).otherwise(
            account("513", recipient, reason)
        ),
        amount=F.lit(1.0),
    )


def new_referrals() -> EpisodeRule:
    """Build the rule for 489: people accepted for service, by decision date."""
    return EpisodeRule(
        listed_as=("489",),
        takes=(F.col(STATUS) == ACTIVE) & F.isnotnull(DECISION_DATE),
        span=DECISION_TO_END_SPAN,
        date=F.min(START),
        account=_account_by_age("489"),
        amount=F.lit(1.0),
    )


def get_episode_rules() -> list[EpisodeRule]:
    """Return the rules that are additive over the episodes in a centre or service."""
    return [
        resident_admissions(),
        days_waited_for_service_rule(),
        days_waited_for_assessment(),
        service_discharges(),
        new_referrals(),
    ]


def count_episodes(
    tables: ReportTables, *rules: EpisodeRule, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Compute daily values for the given rules. Rules that share an account keep separate rows."""
    return sum_by_statistic_keys(
        book_episodes(tables, *rules, grains=grains), apart=[RULE]
    )


def book_episodes(
    tables: ReportTables, *rules: EpisodeRule, grains: Grains
) -> DataFrame:
    """Return one row per rule, grain and episode, with its date, account and amount.

    Spells are partitioned by person before being exploded by rule and grain.
    """
    start_columns, end_columns = zip(*(rule.span for rule in rules), strict=True)
    span_columns = {
        START: select_by_rule(map(F.col, start_columns)),
        END: select_by_rule(map(F.col, end_columns)),
    }
    matches_any_rule = reduce(or_, (applies(rule, tables.centres) for rule in rules))
    spells_df = _extract_reason_code(
        tables.history_by_person().filter(matches_any_rule)
    )
    aggregations = {
        DATE: select_by_rule(rule.date for rule in rules),
        ACCOUNT: select_by_rule(rule.account for rule in rules),
        AMOUNT: select_by_rule(rule.amount for rule in rules),
    }

    def explode_rules_and_grains(df: DataFrame) -> DataFrame:
        return explode_grains(
            match_rules(df, rules, tables.centres).withColumns(span_columns), grains
        )

    return merge_spells(
        tables,
        spells_df,
        (START, END),
        [RULE, *SCOPE],
        aggregations,
        repeat=explode_rules_and_grains,
    )


def first_service_by_visit(
    tables: ReportTables, grains: Grains = CENTRE_AND_SERVICE
) -> DataFrame:
    """Count first services (506) by recorded first contact date.

    A person's episodes with the same first contact date count once.
    """
    rule = EpisodeRule(
        listed_as=("506",),
        takes=(F.col(STATUS) == ACTIVE) & F.isnotnull(FIRST_CONTACT),
        span=STATUS_SPAN,
        date=F.min(FIRST_CONTACT),
        account=_account_by_age("506"),
        amount=F.lit(1.0),
    )
    return sum_by_statistic_keys(book_episodes(tables, rule, grains=grains).distinct())


def organization_admissions(tables: ReportTables) -> DataFrame:
    """Count organization admissions (501), using each person's oldest age band in the quarter."""
    admissions_df = (
        _build_organization_episodes(tables, ACTIVE, STATUS_SPAN, date=F.min(START))
        .groupBy(PARTICIPANT, RECIPIENT, AGE_CODE, DATE)
        .agg(F.count("*").alias(AMOUNT))
    )
    age_band = oldest_band_in_quarter([PARTICIPANT, RECIPIENT], DATE)
    return _sum_by_day(
        _assign_organization_account(
            admissions_df, account("501", F.col(RECIPIENT), age_band)
        )
    )


def files_closed(tables: ReportTables) -> DataFrame:
    """Count the client files closed by the organization (511)."""
    return _sum_by_day(book_closed_files(tables))


def book_closed_files(tables: ReportTables) -> DataFrame:
    """Return the closed file count and account per person, recipient code and date.

    In support services, all of a person's closures use the same reason: that of their earliest
    episode with their lowest source age code.
    """
    sort_key = F.struct(
        F.isnull(AGE_CODE), AGE_CODE, F.isnull(START), START, TIEBREAK, F.col(REASON)
    )
    episodes_df = _build_organization_episodes(
        tables,
        INACTIVE,
        DECISION_TO_DISCHARGE_SPAN,
        date=first_range_value(END),
        first=F.min(sort_key),
    )
    closures_df = episodes_df.groupBy(PARTICIPANT, RECIPIENT, DATE).agg(
        F.count("*").alias(AMOUNT), F.min("first").alias("first")
    )
    reason = F.min("first").over(Window.partitionBy(PARTICIPANT, RECIPIENT))[REASON]
    account_code = F.when(
        F.col(RECIPIENT) == SUPPORT, account("511", SUPPORT, reason)
    ).otherwise(account("511", MENTAL_HEALTH, UNKNOWN_REASON))
    return _assign_organization_account(closures_df, account_code)


def _days_waited_rule(status: str, listed_as: tuple[str, ...]) -> EpisodeRule:
    return EpisodeRule(
        listed_as=listed_as,
        takes=F.col(STATUS) == status,
        span=STATUS_SPAN,
        date=last_range_value(END),
        account=account("407", recipient_code(), "20"),
        amount=days_waited(),
    )


def _account_by_age(statistic_code: str) -> Column:
    return account(statistic_code, recipient_code(), F.col(AGE_CODE))


def _extract_reason_code(spells_df: DataFrame) -> DataFrame:
    """Replace the reason with its code to avoid shuffling long free text during the merge."""
    return spells_df.withColumn(REASON, reason_code(REASON))


def _build_organization_episodes(
    tables: ReportTables, status: str, span: Span, **aggregations: Column
) -> DataFrame:
    spells_df = _extract_reason_code(tables.spells_in(status)).withColumn(
        RECIPIENT, recipient_code()
    )
    return merge_spells(tables, spells_df, span, [RECIPIENT], aggregations)


def _assign_organization_account(df: DataFrame, account_code: Column) -> DataFrame:
    return df.withColumns({CENTRE: F.lit(ORGANIZATION_CENTRE), ACCOUNT: account_code})


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy(DATE, CENTRE, ACCOUNT).agg(total(AMOUNT).alias(VALUE))
