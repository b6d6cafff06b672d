-- Statistic 855, on days with a visit.
SELECT date, '82 9 90' AS funder_service_code,
       '855 ' || sector || ' 5' || coalesce(left(first_value(band) OVER (
           PARTITION BY participant_id, quarter(date) ORDER BY band NULLS FIRST), 1), 'NA')
           AS funder_statistical_account_code, participant_id
FROM (SELECT DISTINCT date, participant_id, band FROM visits_by_grain WHERE sr_code = '80'),
     unnest(['80', '25']) AS sectors (sector)
