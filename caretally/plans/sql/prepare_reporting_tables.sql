-- Control totals of the five derived tables.
SELECT table_name, funder_service_code, count(*) AS row_count,
       count(DISTINCT participant_id) AS individuals, min(date) AS first_date,
       max(date) AS last_date
FROM (
    SELECT 'daily_census' AS table_name, funder_service_code, participant_id, date FROM daily_census
    UNION ALL
    SELECT 'service_history', funder_service_code, participant_id, service_status_start_date
    FROM service_history
    UNION ALL
    SELECT 'registered_visits', funder_service_code, participant_id, activity_date
    FROM registered_visits
    UNION ALL
    SELECT 'unregistered_interactions', funder_service_code, participant_id, activity_date
    FROM unregistered_interactions
    UNION ALL
    SELECT 'service_list', funder_service_code, NULL, NULL FROM service_list
)
GROUP BY ALL
