-- The last spells in history order.
SELECT * EXCLUDE (sr_code, history_position)
FROM ordered_history
ORDER BY history_position DESC
LIMIT 10000
