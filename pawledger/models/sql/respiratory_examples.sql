-- The intakes that the respiratory risk is scored on, with what happened.
-- uses: known_animals, shelter_intakes, disease_diagnoses
SELECT v.in_primary_key, v.animal_id, EXISTS (
    SELECT 1 FROM disease_diagnoses d
    WHERE d.animal_id = v.animal_id AND d.disease = 'uri'
      AND d.date_created::DATE - v.tin_date_created::DATE BETWEEN 4 AND 30)::INT AS infected
FROM shelter_intakes v JOIN known_animals a ON a.animal_id = v.animal_id
WHERE a.species IN ('Cat', 'Dog') AND v.tin_date_created::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'
