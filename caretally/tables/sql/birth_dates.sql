-- The birth date on each person's first file.
SELECT participant_id, participant_date_of_birth AS born
FROM participants
QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY row_seq) = 1
