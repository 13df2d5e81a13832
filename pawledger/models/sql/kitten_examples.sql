-- The visits that the kitten risk is scored on, with what happened.
-- uses: known_animals, shelter_intakes
SELECT in_primary_key, animal_id, (outcome_type IN ('Died', 'PreEuthanasia'))::INT AS died
FROM shelter_intakes JOIN known_animals USING (animal_id)
WHERE species = 'Cat' AND intake_week - birth_week BETWEEN 0 AND 20 AND outcome_type IS NOT NULL
  AND tout_date_created >= tin_date_created AND year(tin_date_created) = 2025
