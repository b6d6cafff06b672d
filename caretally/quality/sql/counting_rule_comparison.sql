-- Individuals served under each of the three rules.
SELECT fiscal_year, funder_service_code, count(*) FILTER (WHERE a) AS enrolled_and_visited,
       count(*) FILTER (WHERE b) AS visited, count(*) FILTER (WHERE c) AS enrolled,
       count(*) FILTER (WHERE b AND NOT c) AS visited_only,
       count(*) FILTER (WHERE c AND NOT b) AS enrolled_only
FROM (
    SELECT year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year, funder_service_code,
           participant_id, bool_or(rule = 'A') AS a, bool_or(rule = 'B') AS b,
           bool_or(rule = 'C') AS c
    FROM (SELECT 'A' AS rule, * FROM served_enrolled_and_visited
          UNION ALL SELECT 'B', * FROM served_visited
          UNION ALL SELECT 'C', * FROM served_enrolled)
    WHERE grain = 'centre' AND date BETWEEN DATE '2024-04-01' AND DATE '2025-12-31'
    GROUP BY ALL
)
GROUP BY ALL
