-- Each closed file with the account of its reason.
SELECT date, '82 9 90' AS funder_service_code,
       CASE WHEN sr_code = '80' THEN '511 80 ' || reason ELSE '511 25 90' END
           AS funder_statistical_account_code,
       participant_id
FROM (
    SELECT merged_end_date AS date, participant_id, sr_code,
           first_value(reason_code) OVER (
               PARTITION BY participant_id, sr_code
               ORDER BY participant_funder_age_group_code NULLS LAST, island NULLS LAST) AS reason
    FROM discharge_episodes
    WHERE grain = 'organization'
)
