-- Statistic 506, dated by the start of the enrollment.
SELECT grain, date, funder_service_code, service_name,
       '506 ' || sr_code || ' ' || band AS funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM (
    SELECT grain, date, funder_service_code, service_name, sr_code, band, participant_id
    FROM census_by_grain
    WHERE service_status = 'Active'
      AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '506')
    GROUP BY ALL
    HAVING max(service_status_duration) = 0
)
GROUP BY ALL
