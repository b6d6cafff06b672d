"""Date helpers for fiscal years (April to March) and calendar quarters."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 4
SECONDS_PER_DAY = 86_400


def fiscal_year(day: Column | str) -> Column:
    """Return the fiscal year of a date, identified by the calendar year in which it starts."""
    return F.year(F.add_months(day, 1 - FISCAL_START_MONTH))


def fiscal_year_start(year: Column | str) -> Column:
    """Return the first day of a fiscal year (1 April)."""
    return F.make_date(year, F.lit(FISCAL_START_MONTH), F.lit(1))


def fiscal_year_end(year: Column | str) -> Column:
    """Return the last day of a fiscal year (31 March)."""
    return F.last_day(F.add_months(fiscal_year_start(year), 11))


def months_left_in_fiscal_year(day: Column | str) -> Column:
    """Return the number of fiscal-year months after the date's month: 11 in April, 0 in March."""
    return F.pmod(FISCAL_START_MONTH - 1 - F.month(day), F.lit(12))


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def explode_dates(dates: Sequence[date]) -> Column:
    """Explode a short list of dates, such as a report's quarter ends, into one row per date."""
    return F.explode(F.lit(list(dates)).cast("array<date>"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the date's month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def quarter_start(day: date, quarter_offset: int = 0) -> date:
    """Return the first day of the date's calendar quarter, shifted by ``quarter_offset`` quarters."""
    return month_start(day, 3 * quarter_offset - (day.month - 1) % 3)


def quarter_ends_between(start_date: date, end_date: date) -> list[date]:
    """Return the calendar quarter ends between ``start_date`` and ``end_date``, inclusive."""
    ends: list[date] = []
    while (
        end := quarter_start(start_date, len(ends) + 1) - timedelta(days=1)
    ) <= end_date:
        ends.append(end)
    return ends
