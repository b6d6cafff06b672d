-- The Kaplan-Meier curve of each centre's stays.
SELECT *, product(1 - discharged / at_risk) OVER (
              PARTITION BY funder_service_code ORDER BY stay_days) AS share_remaining
FROM (
    SELECT funder_service_code, stay_days,
           sum(count(*)) OVER (PARTITION BY funder_service_code ORDER BY stay_days DESC)::BIGINT
               AS at_risk,
           count(discharge_date) AS discharged, count(*) - count(discharge_date) AS still_open
    FROM (SELECT *, (coalesce(discharge_date, DATE '2025-12-31') - admission_date)::INT AS stay_days
          FROM admitted_stays)
    GROUP BY funder_service_code, stay_days
)
