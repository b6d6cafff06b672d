-- Registered visits of any duration with recipient codes, once by centre and once by service.
SELECT v.* REPLACE (CASE WHEN grain = 'service' THEN service_name END AS service_name),
       grain, sr_code, activity_date AS date, participant_funder_age_group_code AS band
FROM registered_visits v JOIN recipient_codes ON centre IS NOT DISTINCT FROM funder_service_code,
     unnest(['centre', 'service']) AS grains (grain)
