-- Statistic 506, dated by the noted first contact.
SELECT grain, first_contact AS date, funder_service_code, service_name,
       '506 ' || sr_code || ' ' || coalesce(participant_funder_age_group_code, 'NA')
           AS funder_statistical_account_code,
       count(DISTINCT [participant_id, participant_funder_age_group_code])::DOUBLE AS value
FROM islands
WHERE kind = 'first contact'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '506')
GROUP BY ALL
