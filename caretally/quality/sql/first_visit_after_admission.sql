-- Each admitted enrollment with its first visit.
WITH admissions AS (
    SELECT *, service_status_start_date AS admission_date,
           max(service_status_end_date) OVER enrollment AS last_end
    FROM ordered_history
    WHERE service_status = 'Active' AND service_status_start_date IS NOT NULL
    WINDOW enrollment AS (PARTITION BY service_enrollment_id)
    QUALIFY history_position = min(history_position) OVER enrollment
)
SELECT service_enrollment_id, a.participant_id, a.funder_service_code, a.service_name,
       admission_date, activity_date AS first_visit_date, v.row_seq AS first_visit_row_seq,
       (activity_date - admission_date)::INTEGER AS days_to_first_visit
FROM admissions a LEFT JOIN registered_visits v
  ON v.participant_id = a.participant_id
 AND v.funder_service_code IS NOT DISTINCT FROM a.funder_service_code
 AND v.service_name IS NOT DISTINCT FROM a.service_name
 AND activity_date BETWEEN admission_date AND last_end
QUALIFY row_number() OVER (PARTITION BY service_enrollment_id ORDER BY activity_date, v.row_seq) = 1
