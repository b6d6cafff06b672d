-- Statistic 407 for the waitlist.
SELECT grain, merged_end_date AS date, funder_service_code, service_name,
       '407 ' || sr_code || ' 20' AS funder_statistical_account_code,
       coalesce(sum(days_waited), 0) AS value
FROM waiting_episodes
WHERE service_status = 'On Waitlist' AND grain <> 'organization'
GROUP BY ALL
