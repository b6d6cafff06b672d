-- Statistic 455, on every enrolled day.
SELECT grain, date, funder_service_code, service_name,
       '455 ' || sr_code || ' ' || min(band) OVER (
           PARTITION BY grain, participant_id, funder_service_code, service_name, quarter(date)
       ) AS funder_statistical_account_code, participant_id
FROM (
    SELECT DISTINCT grain, date, funder_service_code, service_name, participant_id, sr_code, band
    FROM census_by_grain
    WHERE service_status = 'Active'
      AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '455')
)
