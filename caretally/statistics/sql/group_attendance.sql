-- Statistic 491.
SELECT grain, date, funder_service_code, service_name,
       CASE WHEN registered THEN '491 ' || sr_code || ' 20'
            ELSE '491 ' || unregistered_code || ' 10' END AS funder_statistical_account_code,
       sum(CASE WHEN registered THEN 1 ELSE coalesce(activity_count, 0) END) AS value
FROM contacts_by_grain
WHERE activity_individual_group = 'Group'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '491')
GROUP BY ALL
