-- Each discharge against all other stays of its person.
SELECT s.service_enrollment_id, s.participant_id, s.funder_service_code, s.discharge_date,
       count(*) FILTER (o.admission_date < s.discharge_date
                        AND coalesce(o.discharge_date > s.discharge_date, true)) > 0 AS still_in_care,
       first(o.service_enrollment_id ORDER BY o.admission_date, o.service_enrollment_id)
           FILTER (o.admission_date >= s.discharge_date) AS next_enrollment_id,
       first(o.funder_service_code ORDER BY o.admission_date, o.service_enrollment_id)
           FILTER (o.admission_date >= s.discharge_date) AS next_centre,
       min(o.admission_date - s.discharge_date)
           FILTER (o.admission_date >= s.discharge_date)::INT AS days_to_next_admission,
       min(o.admission_date - s.discharge_date)
           FILTER (o.admission_date >= s.discharge_date
                   AND o.funder_service_code IS NOT DISTINCT FROM s.funder_service_code)::INT
           AS days_to_readmission
FROM admitted_stays s
LEFT JOIN admitted_stays o
       ON o.participant_id = s.participant_id AND o.service_enrollment_id <> s.service_enrollment_id
WHERE s.participant_id IS NOT NULL AND s.discharge_date IS NOT NULL
GROUP BY 1, 2, 3, 4
