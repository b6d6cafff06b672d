-- Statistic 955, on days with a visit.
SELECT grain, date, funder_service_code, service_name,
       '955 ' || sr_code || ' ' || coalesce(need_code, 'NA') AS funder_statistical_account_code,
       participant_id
FROM (
    SELECT DISTINCT grain, date, funder_service_code, service_name, participant_id, sr_code,
           participant_ohrs_special_needs
    FROM visits_by_grain
    WHERE participant_ohrs_special_needs IS NOT NULL
      AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '955')
) LEFT JOIN need_codes USING (participant_ohrs_special_needs)
