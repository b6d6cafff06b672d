-- Statistic 406.
SELECT grain, date, funder_service_code, service_name,
       '406 ' || sr_code || ' 20' AS funder_statistical_account_code,
       count(DISTINCT participant_id)::DOUBLE AS value
FROM census_by_grain
WHERE service_status = 'On Waitlist' AND (grain = 'centre' OR date <> service_status_start_date)
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '406')
GROUP BY ALL
