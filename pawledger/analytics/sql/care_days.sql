-- Every day, up to the first of 2026, on which an animal of known species was in care.
-- uses: known_animals, shelter_intakes
SELECT DISTINCT animal_id, species, species_bucket, birth_date, care_day::DATE AS care_day
FROM (
    SELECT animal_id, unnest(generate_series(
        tin_date_created::DATE::TIMESTAMP,
        CASE WHEN tout_date_created IS NULL AND outcome_type IS NULL THEN TIMESTAMP '2026-01-01'
             ELSE tout_date_created END,
        INTERVAL 1 DAY)) AS care_day
    FROM shelter_intakes
) JOIN known_animals USING (animal_id)
