-- The recipient code of every centre in the exports, the null centre included.
SELECT funder_service_code AS centre,
       CASE WHEN substr(funder_service_code, 9, 2) IN ('76', '78')
            THEN CASE WHEN substr(funder_service_code, 6, 2) = '40' THEN '45' ELSE '25' END
            ELSE '80' END AS sr_code
FROM (SELECT funder_service_code FROM services UNION SELECT funder_service_code FROM activities)
