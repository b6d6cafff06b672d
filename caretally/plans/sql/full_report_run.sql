-- Control totals of the five report files.
SELECT output, funder_statistical_account_code, count(*) AS row_count, sum(value) AS value_total,
       count(DISTINCT nullif(participant_id, '')) AS individuals
FROM (
    SELECT 'service_list' AS output, * FROM service_list
    UNION ALL BY NAME SELECT 'census_counts_by_centre' AS output, * FROM census_counts_by_centre
    UNION ALL BY NAME SELECT 'census_counts_by_service' AS output, * FROM census_counts_by_service
    UNION ALL BY NAME SELECT 'visit_counts_by_centre' AS output, * FROM visit_counts_by_centre
    UNION ALL BY NAME SELECT 'visit_counts_by_service' AS output, * FROM visit_counts_by_service
)
GROUP BY ALL
