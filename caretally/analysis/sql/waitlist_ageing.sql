-- The length of the waits that are open at each quarter end.
SELECT quarter_end, funder_service_code, service_status, count(*) AS individuals,
       avg(wait) AS mean_days, median(wait) AS median_days, max(wait) AS longest_days
FROM (
    SELECT quarter_end, funder_service_code, service_status, participant_id,
           max(service_status_duration) AS wait
    FROM daily_census JOIN reporting_quarters ON date = quarter_end
    WHERE service_status IN ('On Waitlist', 'Waiting for Assessment')
    GROUP BY ALL
)
GROUP BY ALL
