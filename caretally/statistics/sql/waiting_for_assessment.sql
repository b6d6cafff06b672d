-- Statistic 406 99.
SELECT grain, date, funder_service_code, service_name,
       '406 99 10' AS funder_statistical_account_code,
       count(DISTINCT participant_id)::DOUBLE AS value
FROM census_by_grain
WHERE service_status = 'Waiting for Assessment'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '406 99')
GROUP BY ALL
