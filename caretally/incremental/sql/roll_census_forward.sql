-- Control totals of the census as of the report date.
SELECT date, funder_service_code, service_status, count(*) AS row_count,
       count(DISTINCT participant_id) AS individuals, sum(service_status_duration) AS duration_total
FROM daily_census
GROUP BY ALL
