-- Each completed assessment with the account of its outcome.
SELECT grain, date, funder_service_code, service_name,
       '512 ' || sr_code || ' ' || CASE
           WHEN contains(note, heading || 'Eligible In-Home – Client Declined') THEN '11'
           WHEN contains(note, heading || 'Eligible In-Home – Admitted') THEN '12'
           WHEN contains(note, heading || 'Eligible – Adult Day') THEN '21'
           WHEN contains(note, heading || 'Eligible – Supportive Housing') THEN '22'
           WHEN contains(note, heading || 'Eligible – Enhanced Respite') THEN '23'
           WHEN contains(note, heading || 'Eligible In-Home – Other Organizations') THEN '29'
           ELSE '12' END AS funder_statistical_account_code,
       participant_id, row_seq
FROM (SELECT *, activity_assessment AS note, 'Assessment Complete/Outcome – ' AS heading
      FROM contacts_by_grain)
WHERE registered AND contains(note, 'Assessment Complete/Outcome')
  AND funder_service_code IN (SELECT centre FROM reporting_centres WHERE prefix = '512')
