-- Reported pairs of centre and account that the code table lacks.
SELECT funder_service_code, funder_statistical_account_code, count(*) AS row_count,
       sum(value) AS value_total, count(DISTINCT participant_id) AS individuals,
       min(date) AS first_date, max(date) AS last_date
FROM centre_records
ANTI JOIN statistical_codes USING (funder_service_code, funder_statistical_account_code)
GROUP BY ALL
