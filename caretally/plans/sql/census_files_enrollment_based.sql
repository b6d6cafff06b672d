-- Control totals of the two census files when enrollment alone counts as being served.
SELECT if(grain = 'service', 'census_counts_by_service', 'census_counts_by_centre') AS output,
       funder_statistical_account_code, count(*) AS row_count, sum(value) AS value_total,
       count(DISTINCT nullif(participant_id, '')) AS individuals
FROM (
    FROM resident_days
    UNION ALL BY NAME FROM waiting_for_service
    UNION ALL BY NAME FROM waiting_for_assessment
    UNION ALL BY NAME FROM served_enrolled
    UNION ALL BY NAME FROM organization_served_enrolled
    UNION ALL BY NAME FROM french_served_enrolled
    UNION ALL BY NAME FROM needs_served_enrolled
)
GROUP BY ALL
