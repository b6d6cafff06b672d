"""Filter predicates for funded services and for the centres that report each statistic."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, CENTRE

# Marker substrings in a service ID.
ALWAYS_REPORTED_MARKER = "--80"
EXCLUDED_MARKER = "--99"

# The second character of a centre code identifies its fund.
REPORTED_FUNDS = ("2", "3")

MAX_LITERAL_CODES = 50_000


def is_funded() -> Column:
    """Match rows whose centre is in a reported fund or whose service is always reported."""
    is_always_reported = F.col("service_id").contains(ALWAYS_REPORTED_MARKER)
    return is_always_reported | F.substring(CENTRE, 2, 1).isin(*REPORTED_FUNDS)


def is_reportable() -> Column:
    """Match rows whose service is funded, has a non-null ID and is not marked as excluded."""
    return ~F.col("service_id").contains(EXCLUDED_MARKER) & is_funded()


def account_starts_with(*prefixes: str) -> Column:
    """Match rows whose account starts with any of the prefixes, such as ``450`` or ``406 99``."""
    return reduce(or_, (F.col(ACCOUNT).startswith(prefix) for prefix in prefixes))


class CentreLookup:
    """Lookup of the centres that report each statistic, based on the funder's code table.

    The table has a few thousand rows regardless of provider size. Up to ``MAX_LITERAL_CODES`` rows,
    centres are inlined as a literal list to allow predicate pushdown; above that, Spark uses a join.
    """

    def __init__(self, codes: DataFrame) -> None:
        self._codes = codes
        self._listed = (
            codes.select(CENTRE, ACCOUNT).dropna().take(MAX_LITERAL_CODES + 1)
        )

    def reporting(self, *prefixes: str) -> Column:
        """Match rows whose centre has an account starting with any of the prefixes."""
        if len(self._listed) > MAX_LITERAL_CODES:
            matching_codes = self._codes.filter(account_starts_with(*prefixes))
            return F.col(CENTRE).isin(matching_codes.select(CENTRE))
        centres = {
            centre for centre, account in self._listed if account.startswith(prefixes)
        }
        return F.col(CENTRE).isin(sorted(centres))
