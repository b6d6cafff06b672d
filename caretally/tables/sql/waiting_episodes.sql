-- Merged waits and their length.
SELECT kind AS service_status, grain, participant_id, sr_code, funder_service_code, service_name,
       participant_funder_age_group_code, island, first_start AS merged_start_date,
       last_end AS merged_end_date, COLUMNS('^all_'),
       (last_end - first_start)::DOUBLE AS days_waited
FROM islands
WHERE kind IN ('On Waitlist', 'Waiting for Assessment')
