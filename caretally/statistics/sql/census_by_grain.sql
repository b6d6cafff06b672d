-- The daily census with recipient codes, once by centre and once by service.
SELECT c.* REPLACE (CASE WHEN grain = 'service' THEN service_name END AS service_name),
       grain, sr_code, participant_funder_age_group_code AS band
FROM daily_census c JOIN recipient_codes ON centre IS NOT DISTINCT FROM funder_service_code,
     unnest(['centre', 'service']) AS grains (grain)
