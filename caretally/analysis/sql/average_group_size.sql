-- Attendances per group session.
SELECT grain, last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS quarter_end,
       funder_service_code, service_name, sum(attended) AS attendances, sum(held) AS sessions,
       sum(attended) / nullif(sum(held), 0) AS average_size
FROM (SELECT *, value AS attended, 0 AS held FROM group_attendance
      UNION ALL SELECT *, 0, value FROM group_sessions)
WHERE date <= DATE '2025-12-31'
GROUP BY ALL
