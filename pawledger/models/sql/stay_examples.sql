-- The visits that the length of stay is predicted for, with how long they lasted.
-- uses: known_animals, shelter_intakes
SELECT in_primary_key, animal_id, (tout_date_created::DATE - tin_date_created::DATE)::INT AS stay_days
FROM shelter_intakes JOIN known_animals USING (animal_id)
WHERE tout_date_created >= tin_date_created AND year(tin_date_created) = 2025
