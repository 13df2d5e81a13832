-- uses: surgery_dashboard_rows
WITH counted AS (
    SELECT CASE WHEN species = 'Special Species' THEN 'special' ELSE 'cat_dog' END AS species_group,
           refined_category, report_month, comp_type, count(*) AS n
    FROM surgery_dashboard_rows
    WHERE refined_category IN ('Spay', 'Neuter') AND report_month BETWEEN DATE '2024-09-01' AND DATE '2025-08-01'
    GROUP BY ALL
), cells AS (
    SELECT *
    FROM (SELECT DISTINCT species_group FROM counted), (SELECT DISTINCT refined_category FROM counted),
         (SELECT DISTINCT report_month FROM counted), (SELECT DISTINCT comp_type FROM counted)
)
SELECT cells.*, coalesce(n, 0) AS surgeries,
       coalesce(round_even(
           1000 * n / sum(n) OVER (PARTITION BY species_group, refined_category, report_month), 0) / 10, 0
       ) AS percentage
FROM cells LEFT JOIN counted USING (species_group, refined_category, report_month, comp_type)
