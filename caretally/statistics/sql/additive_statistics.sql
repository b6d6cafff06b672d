-- The statistics to which every contact adds.
FROM meals_delivered
UNION ALL FROM provider_interactions
UNION ALL FROM support_service_visits
UNION ALL FROM unidentified_interactions
UNION ALL FROM hours_of_care
UNION ALL FROM group_attendance
UNION ALL FROM assessment_outcomes
