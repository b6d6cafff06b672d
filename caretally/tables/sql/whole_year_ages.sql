-- Each activity with the person's age under both leap-day rules.
WITH aged AS (
    SELECT row_seq, participant_id, activity_date, year(activity_date) - year(born) AS years,
           strftime(activity_date, '%m-%d') AS today, strftime(born, '%m-%d') AS birthday,
           years - (today < replace(birthday, '02-29', '02-28'))::INTEGER AS by_feb28,
           years - (today < replace(birthday, '02-29', '03-01'))::INTEGER AS by_mar01
    FROM activities JOIN birth_dates USING (participant_id)
)
SELECT row_seq, participant_id, activity_date, by_feb28::INTEGER AS participant_age,
       by_mar01::INTEGER AS participant_age_mar01,
       coalesce(band, '90') AS participant_funder_age_group_code,
       coalesce(sort_band, 99) AS participant_age_group_sort
FROM aged LEFT JOIN age_bands ON age = by_feb28
