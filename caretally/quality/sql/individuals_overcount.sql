-- A statistic's distinct people beside the sum of its accounts' distinct people.
SELECT fiscal_year, funder_service_code, statistic, count(DISTINCT participant_id) AS individuals,
       count(*) AS sum_of_accounts, count(*) FILTER (WHERE nth = 2) AS counted_more_than_once
FROM (
    SELECT DISTINCT fiscal_year, funder_service_code, participant_id,
           left(funder_statistical_account_code, 3) AS statistic,
           dense_rank() OVER (
               PARTITION BY fiscal_year, funder_service_code, participant_id, statistic
               ORDER BY funder_statistical_account_code) AS nth
    FROM centre_records
    WHERE participant_id IS NOT NULL AND date <= DATE '2025-12-31'
)
GROUP BY ALL
