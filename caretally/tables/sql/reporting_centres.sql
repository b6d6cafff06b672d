-- The account prefixes, of one group and of two, under which each centre is listed.
SELECT DISTINCT funder_service_code AS centre, left(funder_statistical_account_code, n) AS prefix
FROM statistical_codes, unnest([3, 6]) AS lengths (n)
