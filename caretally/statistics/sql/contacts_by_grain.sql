-- Countable visits and unregistered interactions, once by centre and once by service.
SELECT c.* REPLACE (CASE WHEN grain = 'service' THEN service_name END AS service_name), grain,
       activity_date AS date, participant_id <> 'Unregistered' AS registered,
       contains(activity_type, 'ace-to-face') AS direct_care,
       coalesce(left(participant_funder_age_group_code, 1), 'NA') AS age_digit,
       CASE activity_type WHEN 'Face-to-face' THEN 1 WHEN 'Face-to-face Virtual' THEN 2 ELSE 3 END
           AS preference,
       CASE WHEN sr_code <> '80' THEN '65'
            WHEN funder_service_code = '72 5 70 10' THEN (SELECT referral_desk FROM counting_rules)
            ELSE '60' END AS unregistered_code
FROM (
    SELECT * FROM countable_visits
    UNION ALL
    SELECT u.*, sr_code,
           CASE WHEN activity_duration > 300 THEN '05'
                WHEN activity_duration > 120 THEN '04'
                WHEN activity_duration > 60 THEN '03'
                WHEN activity_duration > 30 THEN '02'
                WHEN activity_duration > 5 THEN '01'
                WHEN activity_duration <> 0 THEN '99'
                ELSE '00' END
    FROM unregistered_interactions u
    JOIN recipient_codes ON centre IS NOT DISTINCT FROM funder_service_code
) c, unnest(['centre', 'service']) AS grains (grain)
