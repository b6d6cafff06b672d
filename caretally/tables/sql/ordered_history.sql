-- The history with each spell's recipient code and position in history order.
SELECT h.*, sr_code,
       row_number() OVER (ORDER BY service_enrollment_id, service_status_start_date NULLS LAST,
                                   status_rank NULLS LAST, row_seq) AS history_position
FROM service_history h
LEFT JOIN status_ranks r ON r.service_status = h.service_status
JOIN recipient_codes ON centre IS NOT DISTINCT FROM funder_service_code
