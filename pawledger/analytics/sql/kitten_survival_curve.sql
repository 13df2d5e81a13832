-- uses: known_animals, shelter_intakes, kitten_bands
WITH first_visits AS (
    SELECT * FROM shelter_intakes
    WHERE tin_date_created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY animal_id ORDER BY tin_date_created, in_primary_key) = 1
), followed AS (
    SELECT age_group, coalesce(outcome_type IN ('Died', 'PreEuthanasia'), false) AS died,
           (CASE WHEN tout_date_created IS NULL AND outcome_type IS NULL THEN DATE '2026-01-15'
                 ELSE tout_date_created::DATE END - tin_date_created::DATE)::INT AS days_in_care
    FROM first_visits
    JOIN known_animals USING (animal_id)
    JOIN kitten_bands ON weeks = intake_week - birth_week
    WHERE species = 'Cat' AND days_in_care >= 0
), counted AS (
    SELECT age_group, days_in_care,
           (sum(count(*)) OVER (PARTITION BY age_group ORDER BY days_in_care DESC))::BIGINT AS at_risk,
           count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
    FROM followed GROUP BY age_group, days_in_care
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY age_group ORDER BY days_in_care) AS survival
FROM counted
