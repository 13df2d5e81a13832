-- uses: known_animals, shelter_intakes
SELECT date_trunc('month', r.record_time)::DATE AS report_month, animal_id, a.name, a.species, a.date_of_birth,
       a.sex, v.intake_type, v.tin_date_created AS intake_time, r.record_time AS euthanasia_time,
       (r.record_time::DATE - v.tin_date_created::DATE)::INT AS days_to_euthanasia
FROM outcome_record r
JOIN known_animals a USING (animal_id)
JOIN shelter_intakes v USING (animal_id)
WHERE r.record_type = 'Euthanasia' AND a.species IN ('Cat', 'Dog') AND days_to_euthanasia BETWEEN 4 AND 21
QUALIFY row_number() OVER (
    PARTITION BY report_month, animal_id
    ORDER BY days_to_euthanasia, intake_time, euthanasia_time, v.in_primary_key) = 1
