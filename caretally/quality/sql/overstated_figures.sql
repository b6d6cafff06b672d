-- Reported values that hold items which the funder's definitions leave out.
WITH flagged AS (
    SELECT 'service_not_begun' AS rule, merged_end_date AS date, funder_service_code,
           '407 ' || sr_code || ' 20' AS account, days_waited AS amount
    FROM waiting_episodes w
    WHERE grain = 'centre' AND service_status = 'On Waitlist' AND NOT EXISTS (
        SELECT 1 FROM registered_visits v
        WHERE v.participant_id = w.participant_id
          AND v.funder_service_code IS NOT DISTINCT FROM w.funder_service_code
          AND activity_date BETWEEN merged_end_date AND DATE '2025-12-31')
    UNION ALL
    SELECT 'assessment_pending', merged_end_date, funder_service_code,
           '407 ' || sr_code || ' 20', days_waited
    FROM waiting_episodes
    WHERE grain = 'centre' AND service_status = 'Waiting for Assessment'
      AND merged_end_date > DATE '2025-12-31'
    UNION ALL
    SELECT 'group_of_one', a.date, a.funder_service_code, funder_statistical_account_code, 1
    FROM session_accounts a JOIN stream_group_sessions s
      ON a.date IS NOT DISTINCT FROM s.date AND a.funder_service_code = s.funder_service_code
     AND a.activity_group_id IS NOT DISTINCT FROM s.activity_group_id
    WHERE grain = 'centre' AND individuals + unregistered_attendances < 2
    UNION ALL
    SELECT 'repeated_assessment', date, funder_service_code, funder_statistical_account_code, 1
    FROM counted_assessments a
    WHERE grain = 'centre' AND EXISTS (
        SELECT 1 FROM counted_assessments b
        WHERE b.participant_id = a.participant_id AND b.date = a.date AND b.row_seq < a.row_seq)
    UNION ALL
    SELECT 'closed_while_active', date, funder_service_code, funder_statistical_account_code, 1
    FROM file_closures c
    WHERE EXISTS (
        SELECT 1 FROM service_history h
        WHERE h.participant_id = c.participant_id AND service_status = 'Active'
          AND service_status_start_date < date AND service_status_end_date > date)
), reported AS (
    SELECT 'service_not_begun' AS rule, * FROM days_waited_for_service
    UNION ALL BY NAME SELECT 'assessment_pending' AS rule, * FROM days_waited_for_assessment
    UNION ALL BY NAME SELECT 'group_of_one' AS rule, * FROM group_sessions
    UNION ALL BY NAME SELECT 'repeated_assessment' AS rule, * FROM assessment_outcomes
    UNION ALL BY NAME SELECT 'closed_while_active' AS rule, 'centre' AS grain, * FROM files_closed
)
SELECT r.rule, r.date, r.funder_service_code, funder_statistical_account_code, value,
       count(*) AS cases, coalesce(sum(amount), 0) AS excess
FROM reported r JOIN flagged f
  ON r.rule = f.rule AND r.date IS NOT DISTINCT FROM f.date
 AND r.funder_service_code IS NOT DISTINCT FROM f.funder_service_code
 AND funder_statistical_account_code = account
WHERE grain = 'centre'
GROUP BY ALL
