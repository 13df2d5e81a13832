-- Chart rows of every disease from January through September 2025.
-- uses: infection_cases, infection_population
SELECT * FROM (
    SELECT disease, report_month, animal_id, species, age_group, 'Healthy' AS outcome,
           'Denominator' AS intake_type
    FROM infection_population
    UNION ALL
    SELECT disease, report_month, animal_id, species, age_group, 'Infected', intake_type FROM infection_cases
)
WHERE report_month BETWEEN DATE '2025-01-01' AND DATE '2025-09-01'
