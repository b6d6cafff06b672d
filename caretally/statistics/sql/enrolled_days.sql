-- Active census rows, and whether the person had a visit that day: there, or anywhere.
SELECT c.*,
       EXISTS (SELECT 1 FROM visits_by_grain v
               WHERE v.participant_id = c.participant_id AND v.date = c.date AND v.grain = c.grain
                 AND v.funder_service_code = c.funder_service_code
                 AND v.service_name IS NOT DISTINCT FROM c.service_name) AS visited_there,
       EXISTS (SELECT 1 FROM registered_visits v
               WHERE v.participant_id = c.participant_id AND v.activity_date = c.date)
           AS visited_anywhere
FROM census_by_grain c
WHERE service_status = 'Active'
