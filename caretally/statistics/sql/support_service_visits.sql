-- Statistics 450 and 451 in support services.
SELECT grain, date, funder_service_code, service_name,
       CASE WHEN preference < 3 THEN '450' WHEN activity_type = 'Non-face-to-face' THEN '451'
            ELSE 'NA' END || ' 80 ' || age_digit || (preference = 2)::INTEGER
           AS funder_statistical_account_code,
       coalesce(sum(activity_count), 0) AS value
FROM contacts_by_grain
WHERE registered AND direct_care AND activity_individual_group = 'Individual' AND sr_code = '80'
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix IN ('450', '451'))
GROUP BY ALL
