-- Incidence of every disease in the twelve months before September 2025.
-- uses: history_months, infection_cases, infection_population
WITH cells AS (
    SELECT disease, month_start AS report_month, unnest(['Cat', 'Cat', 'Dog', 'Dog']) AS species,
           unnest(['Adult', 'Kitten', 'Adult', 'Puppy']) AS age_group
    FROM (SELECT month_start, unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease FROM history_months)
    WHERE month_start BETWEEN DATE '2024-09-01' AND DATE '2025-08-01'
), counted AS (
    SELECT cells.*, coalesce(sick.n, 0) AS infected, coalesce(at_risk.n, 0) AS healthy
    FROM cells
    LEFT JOIN (
        SELECT disease, report_month, species, age_group, count(*) AS n FROM infection_cases GROUP BY ALL
    ) sick USING (disease, report_month, species, age_group)
    LEFT JOIN (
        SELECT disease, report_month, species, age_group, count(*) AS n FROM infection_population GROUP BY ALL
    ) at_risk USING (disease, report_month, species, age_group)
)
-- Rounding to a whole number of hundredths keeps an exact half exact.
SELECT *, round_even(10000 * infected / nullif(healthy, 0), 0) / 100 AS infection_percent FROM counted
