-- Statistics 410 and 513.
SELECT grain, merged_end_date AS date, funder_service_code, service_name,
       CASE WHEN funder_service_code = '72 5 82 45' OR sr_code = '45'
                THEN '410 ' || sr_code || ' ' || coalesce(participant_funder_age_group_code, 'NA')
            WHEN sr_code = '80' THEN '513 80 ' || reason_code
            ELSE '513 25 90' END AS funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM discharge_episodes
WHERE funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix IN ('410', '513'))
GROUP BY ALL
