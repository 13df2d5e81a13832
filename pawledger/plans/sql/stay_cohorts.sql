-- Both length-of-stay cohorts in one form.
-- uses: known_animals, stays_outcomed, stays_open
SELECT report_date, cohort, animal_id, outcome, name, species, intake_date, outcome_date, total_days,
       foster_days, shelter_days, stay_type
FROM (
    SELECT *, 'Outcomed' AS cohort FROM stays_outcomed
    UNION ALL BY NAME
    SELECT *, 'No Outcome Yet' AS cohort, 'No Outcome Yet' AS outcome, report_date AS outcome_date FROM stays_open
) JOIN known_animals USING (animal_id)
