-- The figures for each quarter end.
SELECT quarter_end, funder_service_code, funder_statistical_account_code, kind,
       coalesce(sum(value), count(DISTINCT participant_id)) AS value
FROM (
    SELECT *, CASE WHEN participant_id IS NOT NULL THEN 'individuals'
                   WHEN funder_statistical_account_code LIKE '406%' THEN 'snapshot'
                   ELSE 'cumulative' END AS kind
    FROM centre_records
) JOIN reporting_quarters ON date BETWEEN year_start AND quarter_end
WHERE kind <> 'snapshot' OR date = quarter_end
GROUP BY ALL
