-- Visits and people per quarter, as known at its close and as known now.
SELECT quarter_end, funder_service_code, count(*) FILTER (WHERE known) AS visits_at_close,
       count(*) AS visits_now,
       count(DISTINCT participant_id) FILTER (WHERE known) AS individuals_at_close,
       count(DISTINCT participant_id) AS individuals_now
FROM (
    SELECT v.*, last_day(date_trunc('quarter', v.activity_date) + INTERVAL 2 MONTH) AS quarter_end,
           epoch(entered_at) < epoch(quarter_end + 1) AS known
    FROM countable_visits v JOIN activities USING (row_seq)
    WHERE v.activity_date <= DATE '2025-12-31'
)
GROUP BY ALL
