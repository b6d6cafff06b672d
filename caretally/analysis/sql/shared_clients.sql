-- The individuals that two centres both serve in a fiscal year.
WITH clients AS (
    SELECT *, count(*) OVER (PARTITION BY fiscal_year, centre) AS individuals
    FROM (
        SELECT DISTINCT year(date - INTERVAL 3 MONTH)::INT AS fiscal_year,
               funder_service_code AS centre, participant_id
        FROM served_enrolled_and_visited
        WHERE grain = 'centre' AND date <= DATE '2025-12-31'
    )
)
SELECT fiscal_year, a.centre AS centre_a, b.centre AS centre_b, a.individuals AS individuals_a,
       b.individuals AS individuals_b, count(*) AS shared,
       count(*) / (a.individuals + b.individuals - count(*)) AS overlap
FROM clients a JOIN clients b USING (fiscal_year, participant_id)
WHERE a.centre < b.centre
GROUP BY 1, 2, 3, 4, 5
