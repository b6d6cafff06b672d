-- Statistic 855, on every enrolled day.
SELECT date, '82 9 90' AS funder_service_code,
       '855 ' || sector || ' 5'
           || left(min(band) OVER (PARTITION BY participant_id, sector, quarter(date)), 1)
           AS funder_statistical_account_code, participant_id
FROM (
    SELECT DISTINCT date, participant_id, if(sr_code = '80', '80', '25') AS sector, band
    FROM census_by_grain
    WHERE service_status = 'Active'
)
