-- The register of individuals served, once all activities have arrived.
SELECT year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year, funder_service_code, participant_id,
       min(date) AS first_date, max(date) AS last_date, count(*) AS served_days
FROM served_enrolled_and_visited
WHERE grain = 'centre'
GROUP BY ALL
