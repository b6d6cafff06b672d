-- The rows of both files by centre, with their fiscal year.
SELECT *, year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year
FROM (FROM census_counts_by_centre UNION ALL BY NAME FROM visit_counts_by_centre)
