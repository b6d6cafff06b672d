-- The date ranges that each kind of episode is merged from, at every grain.
WITH kinds AS (
    SELECT service_status AS kind, service_status_start_date AS began,
           service_status_end_date AS ended, *
    FROM ordered_history
    WHERE service_status IN ('Active', 'On Waitlist', 'Waiting for Assessment')
    UNION ALL
    SELECT 'discharge', service_decision_date, service_status_start_date, *
    FROM ordered_history WHERE service_status = 'Inactive'
    UNION ALL
    SELECT 'referral', service_decision_date, service_status_end_date, *
    FROM ordered_history WHERE service_status = 'Active' AND service_decision_date IS NOT NULL
    UNION ALL
    SELECT 'first contact', service_status_start_date, service_status_end_date, *
    FROM ordered_history
    WHERE service_status = 'Active' AND service_first_direct_activity IS NOT NULL
)
SELECT *, coalesce(ended, DATE '2026-01-01') AS reach,
       CASE WHEN grain <> 'organization' THEN funder_service_code END AS centre_key,
       CASE WHEN grain = 'service' THEN service_name END AS service_key
FROM kinds, unnest(['organization', 'centre', 'service']) AS grains (grain)
