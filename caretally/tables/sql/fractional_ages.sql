-- Each status row with the person's age and the band for the exact age.
SELECT row_seq, participant_id, began AS service_status_start_date,
       (years - (born + to_years(years) > began)::INTEGER)::INTEGER AS participant_age,
       CASE WHEN began <= born THEN '90'
            WHEN began <= born + INTERVAL 17 YEAR THEN '60'
            WHEN began <= born + INTERVAL 65 YEAR THEN '40'
            WHEN began <= born + INTERVAL 999 YEAR THEN '20'
            ELSE '90' END AS participant_funder_age_group_code
FROM (
    SELECT *, service_status_start_date AS began, (year(began) - year(born))::INTEGER AS years
    FROM services JOIN birth_dates USING (participant_id)
)
