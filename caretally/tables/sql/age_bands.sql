-- The funder's band and the sort band of every age that has one.
SELECT age, CASE WHEN age <= 17 THEN '60' WHEN age <= 65 THEN '40' ELSE '20' END AS band,
       (1 + count(*) FILTER (WHERE highest < age))::INTEGER AS sort_band
FROM range(1, 1000) AS ages (age), unnest([5, 12, 17] || range(24, 100, 5)) AS limits (highest)
GROUP BY age
