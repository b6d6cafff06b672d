-- Yearly statistics by service, by department and overall.
WITH by_service AS (
    SELECT year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year,
           split_part(funder_statistical_account_code, ' ', 1) AS statistic, 'service' AS level,
           coalesce(department, 'Unassigned') AS service_department, funder_service_code,
           service_name, sum(value) AS value
    FROM visit_counts_by_service LEFT JOIN (
        SELECT funder_service_code, service_name, min(service_department) AS department
        FROM functional_centre_mapping GROUP BY ALL
    ) USING (funder_service_code, service_name)
    WHERE date <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT * FROM by_service
UNION ALL
SELECT fiscal_year, statistic, 'department', service_department, NULL, NULL, sum(value)
FROM by_service GROUP BY fiscal_year, statistic, service_department
UNION ALL
SELECT fiscal_year, statistic, 'total', NULL, NULL, NULL, sum(value)
FROM by_service GROUP BY fiscal_year, statistic
