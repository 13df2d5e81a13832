-- uses: stays_outcomed, known_animals
WITH aged AS (
    SELECT *, (intake_date - DATE '0001-01-07') // 7 - birth_week AS intake_weeks,
           (outcome_date - DATE '0001-01-07') // 7 - birth_week AS outcome_weeks,
           if(species = 'Cat', 'Kitten', 'Puppy') AS young
    FROM stays_outcomed JOIN known_animals USING (animal_id)
    WHERE outcome_date BETWEEN '2019-01-01' AND '2025-12-31' AND birth_date IS NOT NULL
)
SELECT year(outcome_date)::INT AS outcome_year, species, if(intake_weeks >= 20, 'Adult', young) AS intake_age_group,
       if(outcome_weeks >= 20, 'Adult', young) AS outcome_age_group, count(*) AS stays,
       count(DISTINCT animal_id) AS animals, avg(intake_weeks) AS mean_intake_weeks,
       avg(shelter_days) AS mean_shelter_days
FROM aged
GROUP BY ALL
