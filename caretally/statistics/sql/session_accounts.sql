-- Each group session under every account that one of its rows falls under.
SELECT DISTINCT grain, date, funder_service_code, service_name,
       '492 00 ' || CASE WHEN activity_type = 'Face-to-face Virtual' THEN '11'
                         WHEN activity_duration IS NULL THEN '10'
                         WHEN activity_duration <= 60 THEN '20'
                         WHEN activity_duration <= 120 THEN '30'
                         WHEN activity_duration <= 300 THEN '40'
                         ELSE '50' END AS funder_statistical_account_code,
       activity_group_id
FROM contacts_by_grain
WHERE activity_individual_group = 'Group'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '492')
