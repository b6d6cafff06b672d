-- Statistic 512.
SELECT grain, date, funder_service_code, service_name, funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM counted_assessments
GROUP BY ALL
