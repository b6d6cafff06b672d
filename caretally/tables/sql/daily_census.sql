-- One row per census spell, day and client file.
WITH bounded AS (
    SELECT *, greatest(service_status_start_date, DATE '2024-04-01') AS first_day,
           least(service_status_end_date, DATE '2026-01-01')
               - (service_status = 'Active')::INTEGER AS final_day
    FROM service_history
    WHERE service_status <> 'Inactive' AND service_status_start_date IS NOT NULL
      AND service_status_end_date >= DATE '2024-04-01'
), days AS (
    SELECT *, first_day + unnest(range(greatest(final_day - first_day, 0) + 1))::INTEGER AS date
    FROM bounded
), aged AS (
    SELECT days.*, participant_ohrs_special_needs, participant_preferred_language,
           (year(date) - year(born) - (strftime(date, '%m-%d')
               < replace(strftime(born, '%m-%d'), '02-29', '02-28'))::INTEGER)::INTEGER AS years
    FROM days JOIN participants USING (participant_id) JOIN birth_dates USING (participant_id)
)
SELECT participant_id, service_enrollment_id, service_id, service_name, funder_service_code,
       service_status, service_status_start_date, service_worker_id, date,
       (date - service_status_start_date)::DOUBLE AS service_status_duration,
       years AS participant_age, coalesce(band, '90') AS participant_funder_age_group_code,
       coalesce(sort_band, 99) AS participant_age_group_sort,
       participant_ohrs_special_needs, participant_preferred_language
FROM aged LEFT JOIN age_bands ON age = years
