-- uses: known_animals, shelter_intakes, disease_diagnoses
WITH in_visits AS (
    SELECT d.animal_id, d.disease, d.incubation_days, d.date_time_diagnosed::DATE AS diagnosed_on, v.in_primary_key,
           v.tin_date_created::DATE AS came_on, v.tout_date_created::DATE AS left_on, v.outcome_type
    FROM disease_diagnoses d
    JOIN shelter_intakes v ON v.animal_id = d.animal_id AND v.tin_date_created <= d.date_time_diagnosed
    QUALIFY row_number() OVER (
        PARTITION BY d.exam_condition_id
        ORDER BY v.tin_date_created DESC, v.tout_date_created DESC NULLS LAST, v.in_primary_key DESC) = 1
),
cases AS (
    SELECT animal_id, disease, in_primary_key, left_on, outcome_type, min(diagnosed_on) AS onset
    FROM in_visits
    WHERE diagnosed_on - came_on BETWEEN incubation_days AND 365 AND coalesce(left_on >= diagnosed_on, true)
    GROUP BY ALL
)
SELECT disease, year(onset)::INT AS case_year, species,
       CASE WHEN (onset - DATE '0001-01-07') // 7 - birth_week >= 20 THEN 'Adult'
            WHEN species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS age_group,
       count(*) AS cases,
       count(*) FILTER (outcome_type IN ('Adoption', 'ReturnToOwner', 'TransferOut')) AS live_releases,
       count(*) FILTER (outcome_type IN ('Died', 'PreEuthanasia')) AS deaths,
       avg(left_on - onset) AS mean_days_to_outcome,
       100 * deaths / nullif(deaths + live_releases, 0) AS fatality_percent
FROM cases JOIN known_animals USING (animal_id)
WHERE species IN ('Cat', 'Dog') AND birth_date IS NOT NULL AND year(onset) BETWEEN 2019 AND 2025
GROUP BY disease, case_year, species, age_group
