-- Active enrollments without a visit for 90 days.
SELECT *, (DATE '2025-12-31' - greatest(last_visit_date, service_status_start_date))::INT AS idle_days
FROM (
    SELECT service_enrollment_id, participant_id, funder_service_code, service_name,
           service_worker_id, service_status_start_date,
           (SELECT max(activity_date)
            FROM registered_visits v
            WHERE v.participant_id = h.participant_id AND activity_date <= DATE '2025-12-31'
              AND v.funder_service_code IS NOT DISTINCT FROM h.funder_service_code) AS last_visit_date
    FROM ordered_history h
    WHERE service_status_start_date <= DATE '2025-12-31'
    QUALIFY history_position = max(history_position) OVER (PARTITION BY service_enrollment_id)
        AND service_status = 'Active'
)
WHERE idle_days >= 90
