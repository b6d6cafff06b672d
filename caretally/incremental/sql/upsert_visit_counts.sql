-- The once-a-day and once-a-session statistics over all deliveries.
FROM mental_health_visits
UNION ALL FROM attendance_days
UNION ALL FROM provider_group_interactions
UNION ALL FROM group_sessions
