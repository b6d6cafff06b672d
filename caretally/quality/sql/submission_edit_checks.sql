-- The funder's consistency rules between statistics.
WITH records AS (
    SELECT *, year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year,
           if(split_part(funder_statistical_account_code, ' ', 2) = '80', '80', '25') AS sector
    FROM (
        SELECT 'centre' AS figure, * FROM served_enrolled_and_visited
        UNION ALL BY NAME SELECT 'sector' AS figure, * FROM organization_served_enrolled_and_visited
        UNION ALL BY NAME SELECT 'admitted' AS figure, * FROM organization_admissions
        UNION ALL BY NAME SELECT 'visited' AS figure, * FROM served_visited
            WHERE funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '955')
        UNION ALL BY NAME SELECT 'needs' AS figure, * FROM needs_served_visited
            WHERE funder_statistical_account_code NOT LIKE '%NA'
    )
    WHERE grain IS DISTINCT FROM 'service' AND date BETWEEN DATE '2024-04-01' AND DATE '2025-12-31'
), figures AS (
    SELECT figure, fiscal_year, sector,
           if(figure IN ('sector', 'admitted'), sector, funder_service_code) AS scope,
           CASE figure
               WHEN 'admitted' THEN sum(value)::BIGINT
               WHEN 'needs' THEN count(DISTINCT [participant_id, funder_statistical_account_code])
               ELSE count(DISTINCT participant_id) END AS n
    FROM records
    GROUP BY figure, fiscal_year, sector, scope
)
SELECT l.fiscal_year, rule, l.scope, l.n AS left_value, coalesce(r.n, 0) AS right_value,
       if(rule = 'needs_add_up', left_value = right_value, left_value <= right_value) AS passed
FROM (VALUES ('centre_within_organization', 'centre', 'sector'),
             ('admissions_cover_served', 'sector', 'admitted'),
             ('needs_add_up', 'visited', 'needs')) AS rules (rule, left_figure, right_figure)
JOIN figures l ON l.figure = left_figure
LEFT JOIN figures r ON r.figure = right_figure AND r.fiscal_year = l.fiscal_year
                   AND r.scope = if(left_figure = 'centre', l.sector, l.scope)
