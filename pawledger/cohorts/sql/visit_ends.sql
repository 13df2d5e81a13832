-- The visits of cats and dogs, each with every time at which it may have ended.
-- uses: known_animals
SELECT v.animal_id, v.tin_date_created, v.outcome_type, coalesce(v.tout_date_created, r.record_time) AS end_time,
       coalesce(v.intake_type IN ('TransferIn', 'Stray', '[Return]', 'OwnerSurrender'), true) AS is_intake
FROM txn_visit v
JOIN known_animals a ON a.animal_id = v.animal_id AND a.species IN ('Cat', 'Dog')
LEFT JOIN (SELECT * FROM outcome_record WHERE record_type = 'Adoption') r
  ON r.animal_id = CASE WHEN v.tout_date_created IS NULL THEN v.animal_id END
