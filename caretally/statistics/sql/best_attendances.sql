-- Each person's best attendance of a day, with the number of contacts that competed.
SELECT grain, date, funder_service_code, service_name, participant_id, row_seq, activity_type,
       CASE WHEN preference < 3 THEN '483' WHEN activity_type = 'Non-face-to-face' THEN '484'
            ELSE 'NA' END || ' ' || sr_code || ' ' || age_digit
           || CASE WHEN preference = 1 THEN '1'
                   WHEN preference = 2 THEN '3'
                   WHEN activity_type = 'Non-face-to-face' THEN '0'
                   WHEN activity_individual_group = 'Group' THEN '1'
                   ELSE '0' END AS funder_statistical_account_code,
       count(*) OVER same_day AS contacts
FROM contacts_by_grain
WHERE registered AND direct_care
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix IN ('483', '484'))
WINDOW same_day AS (PARTITION BY grain, date, funder_service_code, service_name, participant_id)
QUALIFY row_number() OVER (same_day ORDER BY preference, row_seq) = 1
