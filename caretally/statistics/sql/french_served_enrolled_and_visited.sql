-- Statistic 950, on enrolled days with a visit.
WITH french AS (
    SELECT *
    FROM enrolled_days
    WHERE participant_preferred_language = 'French'
      AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '950')
)
SELECT grain, date, funder_service_code, service_name,
       '950 80 10' AS funder_statistical_account_code, participant_id
FROM french WHERE visited_there
UNION
SELECT 'organization', date, '82 9 90', NULL, '950 10 80', participant_id
FROM french WHERE visited_anywhere
