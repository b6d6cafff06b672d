"""Management analytics: running totals, target attainment, wait times, caseloads and forecasts."""
