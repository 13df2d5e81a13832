-- uses: known_animals, shelter_intakes, disease_diagnoses
WITH completed AS (
    SELECT unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease, v.animal_id, v.tin_date_created,
           date_trunc('month', v.tin_date_created)::DATE AS report_month
    FROM shelter_intakes v
    JOIN intake_status_history h
      ON h.operation_record_id = v.in_primary_key AND h.status_date_time = v.tin_date_created
    JOIN ref_code s ON s.code_id = h.status_id AND s.label = 'Completed'
), arrived_infected AS (
    SELECT d.disease, d.animal_id, date_trunc('month', d.date_created)::DATE AS report_month
    FROM disease_diagnoses d JOIN shelter_intakes v ON v.animal_id = d.animal_id
    WHERE d.condition NOT LIKE 'Panleukopenia%'
      AND d.date_created <= last_day(d.date_created)::TIMESTAMP
      AND d.date_created > v.tin_date_created
      AND d.date_created::DATE - v.tin_date_created::DATE < d.incubation_days
)
SELECT c.disease, c.report_month, c.animal_id, a.species, max(c.tin_date_created) AS intake_time
FROM completed c
ANTI JOIN arrived_infected USING (disease, animal_id, report_month)
JOIN known_animals a ON a.animal_id = c.animal_id
WHERE a.species IN ('Cat', 'Dog') AND a.birth_date IS NOT NULL
  AND (c.tin_date_created < last_day(c.report_month)::TIMESTAMP
       OR c.disease = 'diarrhea' AND c.tin_date_created = last_day(c.report_month)::TIMESTAMP)
GROUP BY ALL
