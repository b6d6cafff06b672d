-- Each enrollment's current status, once all status rows have arrived.
SELECT service_enrollment_id, row_seq, participant_id, funder_service_code, service_name,
       service_status, service_status_start_date,
       (DATE '2025-12-31' - service_status_start_date)::INTEGER AS days_in_status
FROM ordered_history
WHERE service_status_start_date <= DATE '2025-12-31'
QUALIFY history_position = max(history_position) OVER (PARTITION BY service_enrollment_id)
