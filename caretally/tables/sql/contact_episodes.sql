-- Episodes of care from visits alone: a gap of more than 90 days starts the next one.
WITH keyed AS (
    SELECT grain, participant_id, sr_code,
           CASE WHEN grain <> 'organization' THEN funder_service_code END AS funder_service_code,
           CASE WHEN grain = 'service' THEN service_name END AS service_name,
           participant_funder_age_group_code, activity_date
    FROM registered_visits JOIN recipient_codes ON centre IS NOT DISTINCT FROM funder_service_code,
         unnest(['organization', 'centre', 'service']) AS grains (grain)
    WHERE activity_date <= DATE '2025-12-31'
), gaps AS (
    SELECT *, activity_date - lag(activity_date) OVER (
        PARTITION BY grain, participant_id, sr_code, funder_service_code, service_name
        ORDER BY activity_date) AS gap
    FROM keyed
), counted AS (
    SELECT *, count(*) FILTER (WHERE gap > 90) OVER (
        PARTITION BY grain, participant_id, sr_code, funder_service_code, service_name
        ORDER BY activity_date)::INTEGER AS island
    FROM gaps
)
SELECT grain, participant_id, sr_code, funder_service_code, service_name,
       participant_funder_age_group_code, island, min(activity_date) AS merged_start_date,
       max(activity_date) + 90 AS merged_end_date, count(*) AS visits
FROM counted
GROUP BY ALL
