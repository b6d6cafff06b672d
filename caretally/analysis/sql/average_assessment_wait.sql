-- Days waited for assessment per new referral.
SELECT year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year, funder_service_code,
       sum(waited) AS days_waited, sum(referred) AS referrals,
       sum(waited) / nullif(sum(referred), 0) AS average_days
FROM (SELECT *, value AS waited, 0 AS referred FROM days_waited_for_assessment
      UNION ALL SELECT *, 0, value FROM new_referrals)
WHERE grain = 'centre' AND date <= DATE '2025-12-31'
GROUP BY ALL
