-- Running counts of the individuals served.
WITH daily AS (
    SELECT fiscal_year, date, funder_service_code AS centre,
           funder_statistical_account_code AS account, count(DISTINCT participant_id) AS seen,
           count(DISTINCT participant_id) FILTER (WHERE date = first_seen) AS newcomers
    FROM (
        SELECT *,
               min(date) OVER (PARTITION BY fiscal_year, funder_key, participant_id) AS first_seen
        FROM centre_records
        WHERE participant_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT fiscal_year, date, centre AS funder_service_code, account AS funder_statistical_account_code,
       coalesce(seen, 0) AS day_individuals, coalesce(newcomers, 0) AS new_individuals,
       (sum(newcomers) OVER (PARTITION BY fiscal_year, centre, account ORDER BY date))::BIGINT
           AS year_to_date
FROM (SELECT fiscal_year, centre, account, min(date) AS began FROM daily GROUP BY ALL)
JOIN fiscal_days USING (fiscal_year)
LEFT JOIN daily USING (fiscal_year, date, centre, account)
WHERE date >= began
