-- The statistics of the visit files, at all grains.
FROM additive_statistics
UNION ALL BY NAME FROM upsert_visit_counts
UNION ALL BY NAME FROM resident_admissions
UNION ALL BY NAME FROM days_waited_for_service
UNION ALL BY NAME FROM days_waited_for_assessment
UNION ALL BY NAME FROM service_discharges
UNION ALL BY NAME FROM new_referrals
UNION ALL BY NAME FROM first_service_by_enrollment
UNION ALL BY NAME FROM organization_admissions
UNION ALL BY NAME FROM files_closed
