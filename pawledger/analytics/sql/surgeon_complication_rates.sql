-- uses: surgery_dashboard_rows
WITH rated AS (
    SELECT year(d.report_month)::INT AS surgery_year, t.performed_by AS surgeon_id, d.surgeon_name, d.comp_type,
           avg((d.comp_type = 'Comp')::INT) OVER (PARTITION BY year(d.report_month), d.surgery_category) AS rate
    FROM surgery_dashboard_rows d JOIN exam_treatment t USING (exam_treatment_id)
)
SELECT surgery_year, surgeon_id, surgeon_name, count(*) AS surgeries,
       count(*) FILTER (comp_type = 'Comp') AS complications, 100 * complications / surgeries AS complication_percent,
       sum(rate) AS expected, complications / nullif(expected, 0) AS observed_to_expected
FROM rated
WHERE surgeon_id IS NOT NULL
GROUP BY surgery_year, surgeon_id, surgeon_name
