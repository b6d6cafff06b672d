-- Statistic 401.
SELECT grain, merged_start_date AS date, funder_service_code, service_name,
       '401 ' || sr_code || ' ' || coalesce(participant_funder_age_group_code, 'NA')
           AS funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM merged_episodes
WHERE funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '401')
GROUP BY ALL
