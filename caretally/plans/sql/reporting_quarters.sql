-- The quarter ends of the census period, each with the start of its fiscal year.
SELECT last_day(month) AS quarter_end, make_date(year(month - INTERVAL 3 MONTH), 4, 1) AS year_start
FROM generate_series(DATE '2024-06-01', DATE '2025-12-01', INTERVAL 3 MONTH) AS months (month)
