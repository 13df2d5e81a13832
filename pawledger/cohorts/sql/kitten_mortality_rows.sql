-- uses: known_animals, history_months, kitten_deaths, kitten_alive_bands
WITH states AS (
    SELECT report_month, animal_id, age_group, outcome, outcome_date AS reference_date, intake_type, intake_date
    FROM kitten_deaths
    UNION ALL
    SELECT report_month, animal_id, age_group, 'Alive', last_day(report_month), intake_type, intake_date
    FROM kitten_alive_bands ANTI JOIN kitten_deaths USING (report_month, animal_id, age_group)
), bands AS (
    SELECT month_start AS report_month, unnest(['0-2 wks', '3-6 wks', '7-12 wks', '13-20 wks']) AS age_group
    FROM history_months
)
SELECT report_month, animal_id, name, birth_date, age_group, outcome, reference_date, intake_type, intake_date,
       ((intake_date - DATE '0001-01-07') // 7 - birth_week)::INT AS intake_age, 1 AS weight
FROM states JOIN known_animals USING (animal_id)
UNION ALL BY NAME
SELECT report_month, age_group, unnest(['Alive', 'Died', 'Euthanised']) AS outcome,
       report_month AS reference_date, 0 AS weight
FROM bands ANTI JOIN states USING (report_month, age_group)
