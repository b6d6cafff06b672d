"""Column expressions for ages and the funder's age bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.cases import map_by_upper_bound, case_when

UNKNOWN_AGE = "90"

# Age bands, keyed by maximum age: unknown, child, adult, elderly. Older bands have lower codes.
AGE_BANDS = {0: UNKNOWN_AGE, 17: "60", 65: "40", 999: "20"}

# The youngest dashboard sort bands, keyed by maximum age. Five-year bands follow up to age 99.
YOUNG_SORT_BANDS = {5: 1, 12: 2, 17: 3, 24: 4}
OLDEST_SORT_BAND = 20
UNKNOWN_SORT_BAND = 99

# The month and day, as MMDD, on which each rule observes a 29 February birthday.
LEAP_DAY_RULES = {"feb28": 228, "mar01": 301}


def birthday_mmdd(birth_date: Column | str, leap_day_rule: str = "feb28") -> Column:
    """Return the birthday as an MMDD integer, applying the leap-day rule to 29 February."""
    if leap_day_rule not in LEAP_DAY_RULES:
        raise ValueError(
            f"leap_day_rule must be one of {tuple(LEAP_DAY_RULES)}, not {leap_day_rule!r}"
        )
    birth_mmdd = _month_and_day(birth_date)
    return F.when(birth_mmdd == 229, LEAP_DAY_RULES[leap_day_rule]).otherwise(
        birth_mmdd
    )


def whole_years(
    birth_date: Column | str, on: Column | str, leap_day_rule: str = "feb28"
) -> Column:
    """Return the age in whole years. The leap-day rule also applies in leap years."""
    is_before_birthday = _month_and_day(on) < birthday_mmdd(birth_date, leap_day_rule)
    return F.year(on) - F.year(birth_date) - is_before_birthday.cast("int")


def age_band(age: Column) -> Column:
    """Return the funder's band for an age in whole years. Infants under one count as unknown."""
    return map_by_upper_bound(age, AGE_BANDS).otherwise(UNKNOWN_AGE)


def sort_band(age: Column) -> Column:
    """Return the sort order (1 to 20) of the dashboard's finer age band, or 99 if unknown."""
    five_year_band = F.least((age / 5).cast("int"), F.lit(OLDEST_SORT_BAND))
    band = map_by_upper_bound(age, YOUNG_SORT_BANDS).otherwise(five_year_band)
    return F.when(age.between(1, max(AGE_BANDS)), band).otherwise(UNKNOWN_SORT_BAND)


def birthdays_passed(birth_date: Column, on: Column) -> Column:
    """Return the exact age rounded down. 29 February maps to the 28th in non-leap years only."""
    years = F.year(on) - F.year(birth_date)
    return years - (F.add_months(birth_date, years * 12) > on).cast("int")


def exact_age_band(birth_date: Column, on: Column) -> Column:
    """Return the funder's band for the exact age, so elderly starts the day after turning 65."""
    return case_when(
        (on <= F.add_months(birth_date, 12 * age), band)
        for age, band in AGE_BANDS.items()
    ).otherwise(UNKNOWN_AGE)


def _month_and_day(day: Column | str) -> Column:
    return F.month(day) * 100 + F.dayofmonth(day)
