-- Completed activities, with NaN as null.
SELECT * EXCLUDE (entered_at) REPLACE (
    nullif(activity_duration, 'NaN'::DOUBLE) AS activity_duration,
    nullif(activity_count, 'NaN'::DOUBLE) AS activity_count,
    nullif(activity_worker_count, 'NaN'::DOUBLE) AS activity_worker_count)
FROM activities
WHERE activity_status = 'Completed'
