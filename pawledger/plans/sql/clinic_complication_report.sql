-- uses: clinic_complications
WITH counted AS (
    SELECT CASE WHEN species = 'Special Species' THEN 'special' ELSE 'cat_dog' END AS species_group,
           surgery_type, date_trunc('month', invoice_time)::DATE AS surgery_month,
           CASE WHEN comp = 'No Comp' THEN 'No Comp' ELSE 'Comp' END AS comp_type, count(*) AS n
    FROM clinic_complications
    WHERE surgery_type IN ('Spay', 'Neuter') AND invoice_time::DATE BETWEEN DATE '2024-09-01' AND DATE '2025-08-31'
    GROUP BY ALL
), cells AS (
    SELECT *
    FROM (SELECT DISTINCT species_group FROM counted), (SELECT DISTINCT surgery_type FROM counted),
         (SELECT DISTINCT surgery_month FROM counted), (SELECT DISTINCT comp_type FROM counted)
)
SELECT cells.*, coalesce(n, 0) AS surgeries,
       coalesce(round_even(
           1000 * n / sum(n) OVER (PARTITION BY species_group, surgery_type, surgery_month), 0) / 10, 0
       ) AS percentage
FROM cells LEFT JOIN counted USING (species_group, surgery_type, surgery_month, comp_type)
