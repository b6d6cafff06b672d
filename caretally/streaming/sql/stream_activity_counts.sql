-- The additive statistics by centre, once all activities have arrived.
SELECT * EXCLUDE (grain, service_name) FROM additive_statistics WHERE grain = 'centre'
