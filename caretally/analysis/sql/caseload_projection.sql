-- A Markov chain with intake, fitted on the last twelve month ends and run twelve months on.
WITH RECURSIVE spells AS (
    SELECT *, first_value(funder_service_code) OVER (
        PARTITION BY service_enrollment_id ORDER BY history_position) AS centre
    FROM ordered_history
    WHERE service_status IS NOT NULL AND service_status_start_date <= DATE '2025-12-31'
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY service_enrollment_id ORDER BY n) AS origin
    FROM (
        SELECT service_enrollment_id, centre, n, arg_max(service_status, history_position) AS state
        FROM spells JOIN range(13) AS month_ends (n)
          ON service_status_start_date <= last_day(DATE '2024-12-01' + to_months(n::INTEGER))
        GROUP BY ALL
    )
), states AS (
    SELECT centre, service_status AS state,
           count(*) FILTER (WHERE n = 12 AND steps.state = service_status)::DOUBLE AS now,
           count(*) FILTER (WHERE n > 0 AND origin IS NULL AND steps.state = service_status) / 12
               AS intake
    FROM steps, (FROM status_ranks)
    GROUP BY centre, service_status
), shares AS (
    SELECT centre, a.service_status AS source, b.service_status AS target,
           coalesce(avg((state = b.service_status)::INTEGER)
                        FILTER (WHERE origin = a.service_status),
                    (a.service_status = b.service_status)::INTEGER) AS share
    FROM steps, (FROM status_ranks) a, (FROM status_ranks) b
    GROUP BY centre, a.service_status, b.service_status
), outlook AS (
    SELECT centre, 0 AS months_ahead, state, now AS enrollments FROM states
    UNION ALL
    SELECT o.centre, months_ahead + 1, target, any_value(intake) + sum(enrollments * share)
    FROM outlook o
    JOIN shares m ON m.centre IS NOT DISTINCT FROM o.centre AND m.source = o.state
    JOIN states t ON t.centre IS NOT DISTINCT FROM o.centre AND t.state = m.target
    WHERE months_ahead < 12
    GROUP BY o.centre, months_ahead, target
)
SELECT centre AS funder_service_code, months_ahead, state AS service_status, enrollments
FROM outlook
