-- The register of group sessions, once all activities have arrived.
SELECT date, funder_service_code, activity_group_id,
       count(*) FILTER (WHERE registered) AS registered_attendances,
       count(DISTINCT participant_id) FILTER (WHERE registered) AS individuals,
       coalesce(sum(activity_count) FILTER (WHERE NOT registered), 0) AS unregistered_attendances,
       max(activity_duration) AS longest_duration, max(activity_worker_count) AS most_workers
FROM contacts_by_grain
WHERE grain = 'centre' AND activity_individual_group = 'Group'
GROUP BY ALL
