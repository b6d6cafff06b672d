-- Episodes of care.
SELECT grain, participant_id, sr_code, funder_service_code, service_name,
       participant_funder_age_group_code, island, first_start AS merged_start_date,
       last_end AS merged_end_date, COLUMNS('^all_'),
       first_contact AS service_first_direct_activity, first_enrollment AS service_enrollment_id
FROM islands
WHERE kind = 'Active'
