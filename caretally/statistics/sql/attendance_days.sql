-- Statistics 483 and 484.
SELECT grain, date, funder_service_code, service_name, funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM best_attendances
GROUP BY ALL
