-- Statistic 403.
SELECT grain, date, funder_service_code, service_name,
       '403 ' || sr_code || ' ' || band AS funder_statistical_account_code,
       count(DISTINCT participant_id)::DOUBLE AS value
FROM census_by_grain
WHERE service_status = 'Active'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '403')
GROUP BY ALL
