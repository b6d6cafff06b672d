-- The statistics of the census files, at all grains.
FROM resident_days
UNION ALL BY NAME FROM waiting_for_service
UNION ALL BY NAME FROM waiting_for_assessment
UNION ALL BY NAME FROM served_enrolled_and_visited
UNION ALL BY NAME FROM organization_served_enrolled_and_visited
UNION ALL BY NAME FROM french_served_enrolled_and_visited
UNION ALL BY NAME FROM needs_served_enrolled_and_visited
