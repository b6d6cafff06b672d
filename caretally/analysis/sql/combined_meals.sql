-- Meals by kind and at the combined level.
SELECT *, hot + frozen + sides / 2 AS combined
FROM (
    SELECT date_trunc('month', date)::DATE AS month, funder_service_code, service_name,
           sum(if(funder_statistical_account_code = '248 80 12', value, 0)) AS hot,
           sum(if(funder_statistical_account_code = '248 80 14', value, 0)) AS frozen,
           sum(if(funder_statistical_account_code = '248 80 16', value, 0)) AS sides,
           sum(if(funder_statistical_account_code = '248 80 NA', value, 0)) AS unclassified
    FROM meals_delivered
    WHERE grain = 'service' AND date <= DATE '2025-12-31'
    GROUP BY ALL
)
