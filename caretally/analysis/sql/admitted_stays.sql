-- Each admitted enrollment from its first admission to its next discharge.
SELECT service_enrollment_id, participant_id, funder_service_code,
       service_status_start_date AS admission_date,
       (SELECT min(d.service_status_start_date)
        FROM service_history d
        WHERE d.service_enrollment_id = a.service_enrollment_id AND d.service_status = 'Inactive'
          AND d.service_status_start_date BETWEEN a.service_status_start_date AND DATE '2025-12-31'
       ) AS discharge_date
FROM service_history a
WHERE service_status = 'Active' AND service_status_start_date <= DATE '2025-12-31'
QUALIFY row_number() OVER (
    PARTITION BY service_enrollment_id ORDER BY service_status_start_date, row_seq) = 1
