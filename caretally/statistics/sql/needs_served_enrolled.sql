-- Statistic 955, on every enrolled day.
WITH reported AS (
    SELECT *
    FROM census_by_grain
    WHERE service_status = 'Active'
      AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '955')
)
SELECT grain, date, '82 9 90' AS funder_service_code, service_name,
       '955 80 ' || coalesce(need_code, 'NA') AS funder_statistical_account_code, participant_id
FROM (
    SELECT grain, date, funder_service_code, service_name, participant_id,
           participant_ohrs_special_needs
    FROM reported WHERE grain = 'service'
    UNION
    SELECT 'organization', date, NULL, NULL, participant_id, participant_ohrs_special_needs
    FROM reported
) LEFT JOIN need_codes USING (participant_ohrs_special_needs)
