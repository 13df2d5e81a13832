-- uses: clinic_surgeries
WITH problems AS (
    SELECT line_id, animal_code, master_problems AS listed
    FROM clinic_animal
    WHERE master_problems IS NOT NULL
      AND NOT coalesce(starts_with(animal_name, 'Queensv') OR contains(animal_name, 'TNR'), false)
)
SELECT s.line_id, p.line_id AS patient_line_id, s.* EXCLUDE (line_id),
       coalesce(p.listed, 'No Complications') AS master_problems,
       CASE WHEN master_problems IN ('Surgical complication', 'Incision complications') THEN 'SIC'
            WHEN master_problems = 'Anesthetic complication' THEN 'Anest'
            WHEN master_problems = 'No Complications' THEN 'No Comp'
            WHEN master_problems IN (
                'Surgical complication,Pyometra,Dehiscence, dental,COHAT 1-2',
                'Vomiting,Surgical complication,Anesthetic arrest,Anemia',
                'Vomiting,Surgical complication,Arrest, anesthetic,Anemia') THEN 'Multiple'
            ELSE 'Others' END AS comp
FROM clinic_surgeries s LEFT JOIN problems p ON p.animal_code = s.animal_code
