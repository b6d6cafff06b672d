-- The statistics that a centre is listed for but has no record of in a quarter.
WITH reported AS (
    SELECT DISTINCT last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS reported_in,
           funder_service_code, split_part(funder_statistical_account_code, ' ', 1) AS statistic
    FROM centre_records
    WHERE date >= DATE '2024-04-01'
), due AS (
    SELECT DISTINCT quarter_end, funder_service_code,
           split_part(funder_statistical_account_code, ' ', 1) AS statistic
    FROM reporting_quarters, statistical_codes
)
SELECT quarter_end, funder_service_code, statistic,
       max(reported_in) FILTER (WHERE reported_in < quarter_end) AS last_reported
FROM due LEFT JOIN reported USING (funder_service_code, statistic)
GROUP BY quarter_end, funder_service_code, statistic
HAVING count(*) FILTER (WHERE reported_in = quarter_end) = 0
