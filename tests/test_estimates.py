"""Tests that compare approximations and model predictions with exact results."""

import logging
import math
from datetime import date

import pytest

from caretally.analysis import queries as analysis
from caretally.analysis.forecast import forecast_visits
from caretally.tables.report_tables import ReportTables
from tests.support import run_sql_definition, values

REPORT_DATE = date(2025, 12, 31)
CUTOFF = date(2025, 10, 1)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def get_monthly_visits(query_name, data_dir):
    """Return (month, centre, participant) for each dated visit on or before the report date."""
    visits = run_sql_definition(query_name, data_dir).select(
        ["activity_date", "funder_service_code", "participant_id"]
    )
    return [
        (visit_date.replace(day=1), centre, participant_id)
        for visit_date, centre, participant_id in zip(
            *visits.to_pydict().values(), strict=True
        )
        if visit_date and visit_date <= REPORT_DATE
    ]


@pytest.mark.parametrize(
    ("tables", "worst_ratio"),
    [("tiny_dir", 1.25), ("sample_dir", 1.25), ("large_dir", 1.0)],
)
def test_forecast_holdout_error_is_within_tolerance_of_baseline(
    spark, request, caplog, tables, worst_ratio
):
    caplog.set_level(logging.INFO, "caretally")
    forecast_df = analysis.year_end_forecast(spark, request.getfixturevalue(tables))
    holdout_rows = forecast_df.filter("actual IS NOT NULL").collect()

    total_abs_error = sum(abs(row.forecast - row.actual) for row in holdout_rows)
    assert total_abs_error <= worst_ratio * sum(
        abs(row.baseline - row.actual) for row in holdout_rows
    )
    assert f"forecast is off by {total_abs_error:.1f}" in caplog.text


def test_holdout_quarter_does_not_leak_into_forecast(spark, sample_dir):
    tables = ReportTables(spark, sample_dir)
    train_df = tables.activities.filter(f"activity_date < '{CUTOFF}'")
    train_tables = ReportTables(spark, sample_dir, activities=train_df)
    columns = "funder_service_code", "month", "forecast"
    assert values(forecast_visits(train_tables), *columns) == values(
        forecast_visits(tables), *columns
    )
