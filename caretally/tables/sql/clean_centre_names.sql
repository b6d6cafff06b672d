-- The display name for each raw centre name.
SELECT DISTINCT funder_service_code, funder_service_name,
       (funder_service_name)
           .regexp_replace('Case Management {0,2}/Supportive Counselling & Services ',
                           'Case Management ', 'g')
           .replace('MH Services', 'Mental Health')
           .replace('COM Clinic/Program – ', '')
           .replace('COM IH Health Care - ', '')
           .regexp_replace('COM Res. – Mental Health – ', '', 'gs')
           .regexp_replace('COM Res. – Addictions – ', 'Res. ', 'gs')
           .replace('CSS IH & CS - Case Management', 'Case Management – CSS')
           .replace('CSS IH & CS - ', '')
           .replace('CCS IH & CS - ', '')
           .replace('COM ', '')
           .replace('CSS ', '')
           .regexp_replace('Health Prom. Educ ', 'Health Promotion/Education ', 'gs')
           .regexp_replace('Health Prom/Educ. ', 'Health Promotion/Education ', 'gs')
           .regexp_replace('[-–]', ' – ', 'g')
           .regexp_replace('[\t-\r\x{85}\p{Z}]+', ' ', 'g')
           .trim(' ') AS clean_name
FROM statistical_codes
WHERE funder_service_name IS NOT NULL
