-- One discharge for overlapping closed enrollments.
SELECT grain, participant_id, sr_code, funder_service_code, service_name,
       participant_funder_age_group_code, island, last_start AS merged_start_date,
       first_end AS merged_end_date, COLUMNS('^all_'),
       CASE WHEN regexp_matches(all_service_status_reasons, '^\p{Nd}\p{Nd}')
            THEN left(all_service_status_reasons, 2) ELSE '90' END AS reason_code
FROM islands
WHERE kind = 'discharge'
