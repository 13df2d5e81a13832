-- uses: disease_series_cells, care_days, infection_cases
SELECT disease, report_month, species, coalesce(cared.n, 0) AS care_days, coalesce(sick.n, 0) AS case_animals,
       1000 * coalesce(sick.n, 0) / cared.n AS rate_per_1000
FROM disease_series_cells
LEFT JOIN (
    SELECT date_trunc('month', care_day)::DATE AS report_month, species, count(*) AS n
    FROM care_days WHERE birth_date IS NOT NULL GROUP BY ALL
) cared USING (report_month, species)
LEFT JOIN (
    SELECT disease, report_month, species, count(DISTINCT animal_id) AS n FROM infection_cases GROUP BY ALL
) sick USING (disease, report_month, species)
