-- The special needs that have a code.
SELECT *
FROM (VALUES ('Physical Disability', '10'), ('Cognitive Impairment', '15'),
             ('Frail And-or Elderly', '20'), ('High Risk Senior', '22'),
             ('Living With Effects Of HIV-AIDS', '25')
) AS codes (participant_ohrs_special_needs, need_code)
