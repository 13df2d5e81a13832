-- uses: kitten_mortality_rows
SELECT report_month, CASE WHEN age_group = '0-2 wks' THEN '0-2 wks' ELSE '3-12 wks' END AS age_category,
       count(*) FILTER (weight = 1 AND outcome = 'Alive') AS alive,
       count(*) FILTER (weight = 1 AND outcome <> 'Alive') AS deceased,
       coalesce(round_even(10000 * deceased / nullif(deceased + alive, 0), 0) / 100, 0) AS deceased_pct
FROM kitten_mortality_rows
WHERE age_group <> '13-20 wks' AND report_month BETWEEN DATE '2024-09-01' AND DATE '2025-08-01'
GROUP BY report_month, age_category
