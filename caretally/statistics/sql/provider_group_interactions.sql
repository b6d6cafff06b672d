-- Statistic 266.
SELECT grain, date, funder_service_code, service_name,
       '266 00 ' || duration_code AS funder_statistical_account_code,
       coalesce(sum(activity_worker_count), 0) AS value
FROM (
    SELECT DISTINCT grain, date, funder_service_code, service_name, duration_code,
           activity_group_id, activity_worker_count
    FROM contacts_by_grain
    WHERE activity_individual_group = 'Group'
      AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '266')
)
GROUP BY ALL
