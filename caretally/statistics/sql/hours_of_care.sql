-- Statistic 454.
SELECT grain, date, funder_service_code, service_name,
       '454 ' || sr_code || ' ' || coalesce(participant_funder_age_group_code, 'NA')
           AS funder_statistical_account_code,
       coalesce(sum(activity_duration / 60), 0) AS value
FROM contacts_by_grain
WHERE registered AND direct_care
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '454')
GROUP BY ALL
