"""Shared building blocks for statistics: row-matching rules and the output schema.

Statistics that read the same table are defined as rules and evaluated together, so that a full
report costs one scan and one shuffle per family of rules instead of one per statistic.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, CENTRE, DATE, GRAIN, SERVICE, VALUE
from caretally.functions.aggregates import total
from caretally.functions.cases import map_by_value
from caretally.tables.funding import CentreLookup

RULE = "rule"
AMOUNT = "amount"

# A statistic has one value per combination of these key columns.
STATISTIC_KEYS = (GRAIN, DATE, CENTRE, SERVICE, ACCOUNT)


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Defines which rows a statistic counts, and the account and amount for each row.

    Attributes:
        listed_as: Account prefixes. A centre reports the statistic if it has an account with one
            of these prefixes in the code table. If empty, all centres report it.
        takes: Filter condition that selects the rows to count.
        account: The account to credit.
        amount: The amount to add to the account.
    """

    listed_as: tuple[str, ...]
    takes: Column
    account: Column
    amount: Column


def applies(rule: Rule, centres: CentreLookup) -> Column:
    """Return whether the row matches the rule and its centre reports the rule's statistic."""
    return (
        centres.reporting(*rule.listed_as) & rule.takes
        if rule.listed_as
        else rule.takes
    )


def match_rules(
    df: DataFrame, rules: Sequence[Rule], centres: CentreLookup
) -> DataFrame:
    """Emit each row once per matching rule, with the rule's index in the ``rule`` column."""
    conditions = [applies(rule, centres) for rule in rules]
    if len(rules) == 1:
        return df.filter(conditions[0]).withColumn(RULE, F.lit(0))
    return (
        df.withColumn("verdicts", F.array(*conditions))
        .select("*", F.posexplode("verdicts").alias(RULE, "applies"))
        .filter("applies")
    )


def select_by_rule(columns: Iterable[Column]) -> Column:
    """Given one expression per rule, select the one at the row's rule index."""
    return map_by_value(F.col(RULE), dict(enumerate(columns)))


def sum_by_statistic_keys(entries: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Sum ``amount`` as ``value``, grouped by the statistic keys and any ``apart`` columns."""
    return (
        entries.groupBy(*STATISTIC_KEYS, *apart)
        .agg(total(AMOUNT).alias(VALUE))
        .drop(*apart)
    )
