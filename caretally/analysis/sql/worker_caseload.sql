-- Each worker's monthly caseload.
WITH in_care AS (
    SELECT *, count(*) OVER (PARTITION BY service_worker_id, date) AS caseload
    FROM (
        SELECT DISTINCT service_worker_id, participant_id, date
        FROM daily_census
        WHERE service_status = 'Active' AND date <= DATE '2025-12-31'
          AND service_worker_id IS NOT NULL
    )
)
SELECT service_worker_id, date_trunc('month', date)::DATE AS month,
       count(DISTINCT participant_id) AS individuals,
       count(*) / day(last_day(min(date))) AS mean_caseload, max(caseload) AS peak_caseload,
       first(date ORDER BY caseload DESC, date) AS peak_date
FROM in_care
GROUP BY ALL
