-- Every death that a month knows of for a cat aged at most 20 weeks, whatever its date.
-- uses: known_animals, shelter_intakes, history_months
WITH fatal AS (
    SELECT m.month_start, v.animal_id, v.in_primary_key, v.intake_type, v.tin_date_created,
           CASE v.outcome_type WHEN 'Died' THEN 'Died' ELSE 'Euthanised' END AS outcome,
           v.tout_date_created::DATE AS outcome_date
    FROM shelter_intakes v
    JOIN history_months m ON v.tin_date_created BETWEEN m.month_end - INTERVAL 5 MONTH AND m.month_end::TIMESTAMP
    WHERE v.outcome_type IN ('Died', 'PreEuthanasia')
), registered AS (
    SELECT unnest((SELECT list(month_start) FROM history_months)) AS month_start, v.animal_id, v.in_primary_key,
           v.intake_type, v.tin_date_created, 'Euthanised' AS outcome, r.record_time::DATE AS outcome_date
    FROM outcome_record r JOIN shelter_intakes v ON v.animal_id = r.animal_id
    WHERE r.record_type = 'Euthanasia' AND v.tin_date_created >= TIMESTAMP '2017-01-01'
), candidates AS (
    SELECT * FROM fatal
    UNION ALL
    SELECT * FROM registered ANTI JOIN fatal USING (month_start, animal_id)
)
SELECT c.*, (c.outcome_date - DATE '0001-01-07') // 7 - a.birth_week AS weeks
FROM candidates c JOIN known_animals a USING (animal_id)
WHERE a.species = 'Cat' AND weeks <= 20
