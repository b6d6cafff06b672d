-- Statistic 501.
SELECT date, '82 9 90' AS funder_service_code,
       '501 ' || sr_code || ' ' || coalesce(band, 'NA') AS funder_statistical_account_code,
       count(*)::DOUBLE AS value
FROM (
    SELECT merged_start_date AS date, sr_code,
           first_value(participant_funder_age_group_code) OVER (
               PARTITION BY participant_id, sr_code, quarter(merged_start_date)
               ORDER BY participant_funder_age_group_code NULLS FIRST) AS band
    FROM merged_episodes
    WHERE grain = 'organization'
)
GROUP BY ALL
