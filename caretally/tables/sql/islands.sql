-- Overlapping ranges merged, per kind of episode, grain, person and supplied age code.
WITH ordered AS (
    SELECT *, row_number() OVER in_order AS n,
           max(reach) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM episode_ranges
    WINDOW in_order AS (PARTITION BY kind, grain, participant_id, sr_code, centre_key, service_key
                        ORDER BY began NULLS LAST, history_position)
), numbered AS (
    SELECT *, CASE WHEN n = 1 OR began IS NOT NULL
                   THEN count(*) FILTER (WHERE began > covered) OVER (
                       PARTITION BY kind, grain, participant_id, sr_code, centre_key, service_key
                       ORDER BY n) END::INTEGER AS island
    FROM ordered
)
SELECT kind, grain, participant_id, sr_code, centre_key AS funder_service_code,
       service_key AS service_name, participant_funder_age_group_code, island,
       first(began ORDER BY n) AS first_start, last(began ORDER BY n) AS last_start,
       first(reach ORDER BY n) AS first_end, last(reach ORDER BY n) AS last_end,
       string_agg(coalesce(began::VARCHAR, 'NA'), ', ' ORDER BY n) AS all_starts,
       string_agg(coalesce(ended::VARCHAR, 'NA'), ', ' ORDER BY n) AS all_ends,
       string_agg(coalesce(s.funder_service_code, 'NA'), ', ' ORDER BY n)
           AS all_funder_service_codes,
       string_agg(coalesce(s.service_name, 'NA'), ', ' ORDER BY n) AS all_service_names,
       string_agg(coalesce(service_status_reason, 'NA'), ', ' ORDER BY n)
           AS all_service_status_reasons,
       CASE WHEN count(service_first_direct_activity) = count(*)
            THEN min(service_first_direct_activity) END AS first_contact,
       min(service_enrollment_id) AS first_enrollment
FROM numbered s
GROUP BY kind, grain, participant_id, sr_code, centre_key, service_key,
         participant_funder_age_group_code, island
