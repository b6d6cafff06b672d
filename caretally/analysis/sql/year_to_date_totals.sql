-- Running totals of the cumulative statistics.
WITH daily AS (
    SELECT fiscal_year, date, funder_service_code AS centre,
           funder_statistical_account_code AS account, sum(value) AS value
    FROM centre_records
    WHERE participant_id IS NULL AND funder_statistical_account_code NOT LIKE '406%'
    GROUP BY ALL
)
SELECT y.fiscal_year, d.date, y.centre AS funder_service_code,
       y.account AS funder_statistical_account_code, coalesce(value, 0) AS day_value,
       sum(value) OVER (PARTITION BY y.fiscal_year, y.centre, y.account ORDER BY d.date)
           AS year_to_date
FROM (SELECT fiscal_year, centre, account, min(date) AS began FROM daily GROUP BY ALL) y
JOIN fiscal_days d ON d.fiscal_year = y.fiscal_year AND d.date >= began
LEFT JOIN daily v
  ON v.date = d.date AND v.centre IS NOT DISTINCT FROM y.centre AND v.account = y.account
