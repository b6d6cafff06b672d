-- The order of statuses that start on the same day.
SELECT *
FROM (VALUES ('Waiting for Assessment', 1), ('On Waitlist', 2), ('On Hold', 3), ('Active', 4),
             ('Inactive', 5)) AS ranks (service_status, status_rank)
