-- uses: history_months, infection_charts
WITH chart AS (
    SELECT * EXCLUDE (disease), 1 AS weight FROM infection_charts WHERE disease = 'ringworm'
), cells AS (
    SELECT month_start AS report_month, unnest(['Cat', 'Cat', 'Dog', 'Dog']) AS species,
           unnest(['Adult', 'Kitten', 'Adult', 'Puppy']) AS age_group, 'Infected' AS outcome, 0 AS weight
    FROM history_months
    WHERE month_start BETWEEN DATE '2025-01-01' AND DATE '2025-09-01'
)
SELECT * FROM chart
UNION ALL BY NAME
SELECT * FROM cells ANTI JOIN chart USING (report_month, species, age_group, outcome)
