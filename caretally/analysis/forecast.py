"""Forecast each centre's visits for the rest of the fiscal year.

The report's last quarter is the holdout set used for evaluation. The model is trained on all
earlier months with exponentially decaying weights. A monthly forecast multiplies three factors:

* calendar: the centre's weekday and weekend visit rates, times the month's days of each type;
* level: the ratio of actual to calendar-expected visits, weighted towards recent months;
* growth: the provider-wide trend, which is far more stable than that of a single centre.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from caretally.columns import ACTIVITY_DATE, CENTRE, MONTH
from caretally.functions.aggregates import total
from caretally.functions.periods import months_left_in_fiscal_year, quarter_start
from caretally.sources.parquet import stage
from caretally.tables.contacts import filter_countable_contacts
from caretally.tables.report_tables import ReportTables

log = logging.getLogger(__name__)

BASELINE_MONTHS = 3
# Exponential decay per factor: a month's weight relative to the following month.
LEVEL_DECAY = 0.55
GROWTH_DECAY = 0.8
CALENDAR_DECAY = 0.9
# Growth is estimated from the ratio of visits in months this far apart.
GROWTH_LAG_MONTHS = 6
# Additive smoothing for both sides of that ratio, which keeps it near 1 for small providers.
GROWTH_PRIOR_VISITS = 2_000
MAX_MONTHLY_GROWTH = 0.03


def forecast_visits(
    tables: ReportTables, steepest_growth: float = MAX_MONTHLY_GROWTH
) -> DataFrame:
    """Return actual, baseline and forecast visits per centre and month from the holdout quarter on.

    The baseline is the mean of the three months before that quarter. The provider's monthly growth
    or decline is capped at ``steepest_growth`` (0 to 0.5), because a faster change indicates a
    start-up or closure rather than a trend to extrapolate.
    """
    if not 0 <= steepest_growth <= 0.5:
        raise ValueError(
            f"steepest_growth must be from 0 to 0.5, not {steepest_growth}"
        )
    report_date = tables.options.report_date
    cutoff = quarter_start(report_date)
    monthly_visits = _monthly_visits(tables, cutoff)
    month_offset = F.col("ahead")
    visits = F.col("visits")
    expected_visits = F.col("usual")
    growth = min(
        max(_estimate_monthly_growth(monthly_visits), 1 - steepest_growth),
        1 + steepest_growth,
    )
    total_weight = _weighted_training_sum(F.lit(1), LEVEL_DECAY)
    level = (
        _weighted_training_sum(visits / expected_visits, LEVEL_DECAY * growth)
        / total_weight
    )
    recent_visits = F.when(month_offset >= -BASELINE_MONTHS, visits)
    return (
        monthly_visits.withColumn("usual", _calendar_expected_visits())
        .select(
            CENTRE,
            MONTH,
            F.when(F.col(MONTH) <= report_date, visits).alias("actual"),
            (_weighted_training_sum(recent_visits, decay=1) / BASELINE_MONTHS).alias(
                "baseline"
            ),
            (level * expected_visits * F.pow(growth, month_offset)).alias("forecast"),
        )
        .filter(F.col(MONTH) >= cutoff)
    )


def report_errors(forecasts: DataFrame) -> Row:
    """Log and return holdout visits and the total absolute errors of the forecast and baseline."""
    actual = F.col("actual")
    errors = forecasts.agg(
        total(actual).alias("visits"),
        total(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
        total(F.abs(F.col("baseline") - actual)).alias("baseline_error"),
    ).first()
    log.info(
        "On %.0f held-out visits the forecast is off by %.1f, the baseline by %.1f",
        *errors,
    )
    return errors


def _monthly_visits(tables: ReportTables, cutoff: date) -> DataFrame:
    """Count visits in every training and forecast month for centres with a visit before the cutoff.

    ``ahead`` is the month offset from the cutoff, so it is negative for training months. Months
    before a centre opened are excluded unless they fall within the baseline period.
    """
    counts = (
        filter_countable_contacts(tables.visits, tables.options)
        .filter(F.isnotnull(CENTRE) & F.isnotnull(ACTIVITY_DATE))
        .groupBy(CENTRE, F.trunc(ACTIVITY_DATE, "month").alias(MONTH))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(_is_weekend(ACTIVITY_DATE)).alias("weekend_visits"),
        )
        .transform(stage)
    )
    first_visit_offset = F.months_between(F.min(MONTH), F.lit(cutoff)).cast("int")
    start_offset = F.least(first_visit_offset, F.lit(-BASELINE_MONTHS))
    return (
        counts.filter(F.col(MONTH) < cutoff)
        .groupBy(CENTRE)
        .agg(
            F.sequence(start_offset, months_left_in_fiscal_year(F.lit(cutoff))).alias(
                "ahead"
            )
        )
        .withColumn("ahead", F.explode("ahead"))
        .withColumn(MONTH, F.add_months(F.lit(cutoff), "ahead"))
        .join(counts, [CENTRE, MONTH], "left")
        .fillna(0, ["visits", "weekend_visits"])
    )


def _weighted_training_sum(value: Column, decay: float = CALENDAR_DECAY) -> Column:
    """Return the centre's decay-weighted sum over training months only, to prevent data leakage."""
    centre_window = Window.partitionBy(CENTRE).orderBy("ahead")
    unbounded_window = centre_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(_apply_decay(value, decay)).over(unbounded_window)


def _apply_decay(value: Column, decay: float) -> Column:
    return F.when(F.col("ahead") < 0, value * F.pow(float(decay), -1 - F.col("ahead")))


def _calendar_expected_visits() -> Column:
    """Return the month's expected visits at the centre's rates, add-one smoothed to stay above 0."""
    weekend_days = F.size(F.filter(F.sequence(MONTH, F.last_day(MONTH)), _is_weekend))
    weekdays = F.dayofmonth(F.last_day(MONTH)) - weekend_days
    weekend_visits = F.col("weekend_visits")
    weekday_rate = (
        _weighted_training_sum(F.col("visits") - weekend_visits) + 1
    ) / _weighted_training_sum(weekdays)
    weekend_rate = (
        _weighted_training_sum(weekend_visits) + 1
    ) / _weighted_training_sum(weekend_days)
    return weekdays * weekday_rate + weekend_days * weekend_rate


def _estimate_monthly_growth(monthly_visits: DataFrame) -> float:
    """Estimate the provider's monthly growth factor, collecting one row per training month."""
    visits_by_offset = dict(
        monthly_visits.filter("ahead < 0").groupBy("ahead").sum("visits").collect()
    )
    lagged_total = current_total = GROWTH_PRIOR_VISITS
    for month_offset in sorted(visits_by_offset)[GROWTH_LAG_MONTHS:]:
        weight = GROWTH_DECAY ** (-1 - month_offset)
        lagged_total += weight * visits_by_offset[month_offset - GROWTH_LAG_MONTHS]
        current_total += weight * visits_by_offset[month_offset]
    return (current_total / lagged_total) ** (1 / GROWTH_LAG_MONTHS)


def _is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5
