-- The attendance register, once all activities have arrived.
SELECT * EXCLUDE (grain, service_name) FROM best_attendances WHERE grain = 'centre'
