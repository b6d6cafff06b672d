-- Each input row with every rule that it breaks.
WITH checked AS (
    SELECT 'participants' AS table_name, row_seq,
           row_seq > min(row_seq) OVER (PARTITION BY participant_id) AS repeated_id
    FROM participants
    UNION ALL BY NAME
    SELECT 'services' AS table_name, row_seq, service_status_start_date IS NULL AS missing_date,
           coalesce(service_status, '') NOT IN (
               'Waiting for Assessment', 'Waiting for Service Initiation', 'On Waitlist',
               'Not Admitted', 'Active', 'On Hold', 'Inactive') AS unknown_status,
           (participant_id IN (SELECT participant_id FROM participants)) IS NOT TRUE
               AS unknown_participant,
           (funder_service_code IN (SELECT funder_service_code FROM statistical_codes)) IS NOT TRUE
               AS unknown_centre,
           row_seq > min(row_seq) OVER (PARTITION BY content) AS repeated_row
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (row_seq, entered_at))) AS content FROM services)
    UNION ALL BY NAME
    SELECT 'activities' AS table_name, row_seq, activity_date IS NULL AS missing_date,
           activity_duration < 0 OR activity_count < 0 OR activity_worker_count < 0
               AS negative_number,
           (participant_id = 'Unregistered'
               OR participant_id IN (SELECT participant_id FROM participants)) IS NOT TRUE
               AS unknown_participant,
           (funder_service_code IN (SELECT funder_service_code FROM statistical_codes)) IS NOT TRUE
               AS unknown_centre,
           row_seq > min(row_seq) OVER (PARTITION BY content) AS repeated_row
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (row_seq, entered_at))) AS content FROM activities)
)
SELECT table_name, row_seq, rule
FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, row_seq))))
WHERE broken
