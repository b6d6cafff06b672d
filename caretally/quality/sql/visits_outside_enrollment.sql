-- Visits that no active spell covers, found by pairing each visit with every spell of its person.
SELECT v.row_seq, v.participant_id, v.funder_service_code, activity_date,
       max(ended) FILTER (WHERE began < activity_date) AS previous_end,
       min(began) FILTER (WHERE began > activity_date) AS next_start
FROM registered_visits v LEFT JOIN (
    SELECT *, service_status_start_date AS began, service_status_end_date AS ended
    FROM service_history WHERE service_status = 'Active'
) s ON s.participant_id = v.participant_id
   AND s.funder_service_code IS NOT DISTINCT FROM v.funder_service_code
WHERE activity_date IS NOT NULL
GROUP BY v.row_seq, v.participant_id, v.funder_service_code, activity_date
HAVING count(*) FILTER (
    WHERE began = activity_date OR (began < activity_date AND activity_date < ended)) = 0
