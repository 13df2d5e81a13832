-- uses: known_animals, shelter_intakes, disease_diagnoses
WITH visits AS (
    SELECT unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease, in_primary_key, animal_id, species,
           tin_date_created::DATE AS intake_date, date_trunc('month', tin_date_created)::DATE AS intake_month,
           (intake_month - DATE '0001-01-07') // 7 - birth_week >= 20 AS is_adult,
           tout_date_created::DATE - intake_date AS stay
    FROM shelter_intakes JOIN known_animals USING (animal_id)
    WHERE species IN ('Cat', 'Dog') AND birth_date IS NOT NULL AND stay >= 0
), onsets AS (
    SELECT v.*, min(d.date_created::DATE - v.intake_date) AS onset, min(d.incubation_days) AS incubation_days
    FROM visits v
    LEFT JOIN disease_diagnoses d ON d.animal_id = v.animal_id AND d.disease = v.disease
         AND d.date_created::DATE BETWEEN v.intake_date AND v.intake_date + v.stay::INT
    GROUP BY ALL
), cases AS (
    SELECT c.disease, c.in_primary_key, c.intake_month, c.species, c.stay, avg(o.stay) AS control_days
    FROM onsets c
    LEFT JOIN onsets o ON o.disease = c.disease AND o.species = c.species AND o.intake_month = c.intake_month
         AND o.is_adult = c.is_adult AND o.stay >= c.onset AND (o.onset IS NULL OR o.onset > c.onset)
    WHERE c.onset BETWEEN c.incubation_days AND 365
    GROUP BY ALL
)
SELECT disease, year(intake_month)::INT AS intake_year, species, count(*) AS cases,
       count(control_days) AS matched_cases, avg(stay) FILTER (control_days IS NOT NULL) AS mean_case_days,
       avg(control_days) AS mean_control_days
FROM cases
GROUP BY ALL
