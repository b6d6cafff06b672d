-- Statistic 452.
SELECT grain, date, funder_service_code, service_name,
       '452 ' || unregistered_code || ' 00' AS funder_statistical_account_code,
       coalesce(sum(activity_count), 0) AS value
FROM contacts_by_grain
WHERE NOT registered AND activity_individual_group = 'Individual'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '452')
GROUP BY ALL
