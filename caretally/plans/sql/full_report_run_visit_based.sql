-- Control totals of the five report files when counting by visits.
-- Uses visit_based_rules as counting_rules.
WITH census AS (
    FROM resident_days
    UNION ALL BY NAME FROM waiting_for_service
    UNION ALL BY NAME FROM waiting_for_assessment
    UNION ALL BY NAME FROM served_visited
    UNION ALL BY NAME FROM organization_served_visited
    UNION ALL BY NAME FROM french_served_visited
    UNION ALL BY NAME FROM needs_served_visited
), cumulative AS (
    FROM additive_statistics
    UNION ALL BY NAME FROM upsert_visit_counts
    UNION ALL BY NAME FROM resident_admissions
    UNION ALL BY NAME FROM days_waited_for_service
    UNION ALL BY NAME FROM days_waited_for_assessment
    UNION ALL BY NAME FROM service_discharges
    UNION ALL BY NAME FROM new_referrals
    UNION ALL BY NAME FROM first_service_by_visit
    UNION ALL BY NAME FROM organization_admissions
    UNION ALL BY NAME FROM files_closed
)
SELECT output, funder_statistical_account_code, count(*) AS row_count, sum(value) AS value_total,
       count(DISTINCT nullif(participant_id, '')) AS individuals
FROM (
    SELECT 'service_list' AS output, * FROM service_list
    UNION ALL BY NAME
    SELECT 'census_counts_by_' || if(grain = 'service', grain, 'centre') AS output, * FROM census
    UNION ALL BY NAME
    SELECT 'visit_counts_by_' || if(grain = 'service', grain, 'centre') AS output, * FROM cumulative
)
GROUP BY ALL
