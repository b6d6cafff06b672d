-- Every day of the fiscal years that have records, up to the report date.
SELECT fiscal_year,
       unnest(generate_series(make_date(fiscal_year, 4, 1),
                              least(make_date(fiscal_year + 1, 3, 31), DATE '2025-12-31'),
                              INTERVAL 1 DAY))::DATE AS date
FROM (SELECT DISTINCT fiscal_year FROM centre_records)
