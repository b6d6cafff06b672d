-- Visits that pass the five-minute rule, with their recipient and duration codes.
SELECT v.*, sr_code,
       CASE WHEN coalesce(activity_duration, 0) = 0 THEN '00'
            WHEN activity_duration <= 5 THEN '99'
            WHEN activity_duration <= 30 THEN '01'
            WHEN activity_duration <= 60 THEN '02'
            WHEN activity_duration <= 120 THEN '03'
            WHEN activity_duration <= 300 THEN '04'
            ELSE '05' END AS duration_code
FROM registered_visits v JOIN recipient_codes ON centre IS NOT DISTINCT FROM funder_service_code
WHERE activity_duration > 5 OR coalesce(activity_duration, 0) = 0
   OR funder_service_code = '72 5 82 14' OR (SELECT short_visits_count FROM counting_rules)
