-- Statistic 265.
SELECT grain, date, funder_service_code, service_name,
       '265 ' || sr_code || ' ' || duration_code AS funder_statistical_account_code,
       coalesce(sum(activity_count * activity_worker_count), 0) AS value
FROM contacts_by_grain
WHERE registered AND direct_care AND activity_individual_group = 'Individual'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '265')
GROUP BY ALL
