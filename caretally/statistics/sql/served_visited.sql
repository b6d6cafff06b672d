-- Statistic 455, on days with a visit.
SELECT grain, date, funder_service_code, service_name,
       '455 ' || sr_code || ' ' || coalesce(first_value(band) OVER (
           PARTITION BY grain, participant_id, funder_service_code, service_name, quarter(date)
           ORDER BY band NULLS FIRST), 'NA') AS funder_statistical_account_code, participant_id
FROM (
    SELECT DISTINCT grain, date, funder_service_code, service_name, participant_id, sr_code, band
    FROM visits_by_grain
    WHERE funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '455')
)
