-- Statistic 511.
SELECT date, funder_service_code, funder_statistical_account_code, count(*)::DOUBLE AS value
FROM file_closures
GROUP BY ALL
