-- uses: shelter_intakes
WITH axis AS (
    SELECT as_of, month_rule,
           unnest(generate_series(TIMESTAMP '2025-01-01', last_month, INTERVAL 1 MONTH))::DATE AS report_month
    FROM (VALUES
        (DATE '2025-09-15', 'plain', TIMESTAMP '2025-09-01'),
        (DATE '2025-09-15', 'january', TIMESTAMP '2025-09-01'),
        (DATE '2026-01-15', 'plain', TIMESTAMP '2026-01-01'),
        (DATE '2026-01-15', 'january', TIMESTAMP '2025-12-01')
    ) AS t(as_of, month_rule, last_month)
)
SELECT axis.*, count(animal_id) AS intakes, count(DISTINCT animal_id) AS animals
FROM axis LEFT JOIN shelter_intakes ON date_trunc('month', tin_date_created)::DATE = report_month
GROUP BY ALL
