-- Statistic 248.
SELECT grain, date, funder_service_code, service_name,
       '248 80 ' || CASE
           WHEN regexp_matches(service_sub_service_name, 'Hot|Cold') THEN '12'
           WHEN regexp_matches(service_sub_service_name, 'Frozen') THEN '14'
           WHEN regexp_matches(service_sub_service_name, 'Soup|Dessert|Side') THEN '16'
           ELSE 'NA' END AS funder_statistical_account_code,
       coalesce(sum(activity_count), 0) AS value
FROM contacts_by_grain
WHERE registered
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '248')
GROUP BY ALL
