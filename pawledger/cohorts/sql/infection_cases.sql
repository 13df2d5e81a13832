-- uses: known_animals, shelter_intakes, disease_diagnoses
WITH cases AS (
    SELECT d.disease, date_trunc('month', d.date_created)::DATE AS report_month, a.animal_id, d.condition,
           a.name, a.species, a.birth_date, a.birth_week, max(v.intake_type) AS intake_type,
           max(v.tin_date_created)::DATE AS intake_date, min(d.date_created)::DATE AS exam_date
    FROM disease_diagnoses d
    JOIN known_animals a ON a.animal_id = d.animal_id
    JOIN shelter_intakes v ON v.animal_id = d.animal_id
    WHERE a.species IN ('Cat', 'Dog') AND a.birth_date IS NOT NULL
      AND d.date_created::DATE - v.tin_date_created::DATE BETWEEN d.incubation_days AND 365
      AND d.date_created <= last_day(d.date_created)::TIMESTAMP
    GROUP BY ALL
)
SELECT * EXCLUDE (birth_week),
       CASE WHEN (report_month - DATE '0001-01-07') // 7 - birth_week >= 20 THEN 'Adult'
            WHEN species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS age_group
FROM cases
