-- Statistics 450 and 451 in mental health.
SELECT grain, date, funder_service_code, service_name,
       CASE WHEN preference < 3 THEN '450' WHEN activity_type = 'Non-face-to-face' THEN '451'
            ELSE 'NA' END || ' 25 ' || age_digit || (preference = 2)::INTEGER
           AS funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM (
    SELECT *
    FROM contacts_by_grain
    WHERE registered AND direct_care AND activity_individual_group = 'Individual' AND sr_code = '25'
      AND funder_service_code IN (
          SELECT centre FROM reporting_centres WHERE prefix IN ('450', '451'))
    QUALIFY row_number() OVER (
        PARTITION BY grain, date, funder_service_code, service_name, participant_id
        ORDER BY preference, row_seq) = 1
)
GROUP BY ALL
