-- Each person's fiscal year across all centres.
WITH records AS (
    SELECT year(date - INTERVAL 3 MONTH)::INT AS fiscal_year, *
    FROM (
        SELECT participant_id, date, funder_service_code AS centre, service_status AS kind,
               NULL AS minutes
        FROM daily_census
        WHERE service_status IN ('Active', 'On Waitlist', 'Waiting for Assessment')
        UNION ALL
        SELECT participant_id, activity_date, funder_service_code, 'visit', activity_duration
        FROM countable_visits
    )
    WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-12-31'
)
SELECT fiscal_year, participant_id,
       count(DISTINCT date) FILTER (kind = 'Active') AS active_days,
       count(DISTINCT date) FILTER (kind <> 'visit') - active_days AS waiting_days,
       count(*) FILTER (kind = 'visit') AS visits,
       coalesce(sum(minutes / 60), 0) AS hours,
       count(DISTINCT centre) FILTER (kind IN ('Active', 'visit')) AS centres,
       first(centre ORDER BY alike DESC, centre) FILTER (kind = 'visit' AND centre IS NOT NULL)
           AS main_centre,
       rank() OVER (PARTITION BY fiscal_year ORDER BY visits DESC) AS visit_rank
FROM (SELECT *, count(*) OVER (PARTITION BY fiscal_year, participant_id, centre, kind) AS alike
      FROM records)
GROUP BY fiscal_year, participant_id
