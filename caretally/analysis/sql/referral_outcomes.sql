-- Each quarter's referrals by what became of them.
SELECT last_day(date_trunc('quarter', referred) + INTERVAL 2 MONTH) AS quarter_end,
       funder_service_code,
       CASE WHEN refused IS NOT NULL THEN 'refused' WHEN admitted IS NOT NULL THEN 'admitted'
            WHEN withdrawn IS NOT NULL THEN 'withdrawn' ELSE 'open' END AS outcome,
       count(*) AS referrals,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter_end, funder_service_code) AS share,
       avg(coalesce(refused, admitted, withdrawn, DATE '2025-12-31') - referred) AS mean_days
FROM (
    SELECT first(funder_service_code ORDER BY began, row_seq) AS funder_service_code,
           min(began) AS referred,
           min(began) FILTER (service_status = 'Not Admitted') AS refused,
           min(began) FILTER (service_status = 'Active') AS admitted,
           min(began) FILTER (service_status = 'Inactive') AS withdrawn
    FROM (SELECT *, service_status_start_date AS began FROM services)
    WHERE began <= DATE '2025-12-31' AND NOT contains(service_id, '--99')
      AND (contains(service_id, '--80') OR substr(funder_service_code, 2, 1) IN ('2', '3'))
    GROUP BY service_enrollment_id
)
GROUP BY 1, 2, 3
