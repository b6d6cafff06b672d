-- Statistic 492.
SELECT grain, date, funder_service_code, service_name, funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM session_accounts
GROUP BY ALL
