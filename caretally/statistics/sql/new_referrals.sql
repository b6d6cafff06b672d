-- Statistic 489.
SELECT grain, first_start AS date, funder_service_code, service_name,
       '489 ' || sr_code || ' ' || coalesce(participant_funder_age_group_code, 'NA')
           AS funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM islands
WHERE kind = 'referral'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '489')
GROUP BY ALL
