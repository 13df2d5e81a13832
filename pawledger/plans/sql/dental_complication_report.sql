-- uses: sited_treatments, dental_surgeries, dental_complications
WITH candidates AS (
    SELECT exam_treatment_id, 'Dental' AS refined_category, 'NoComp' AS comp_type FROM dental_surgeries
    UNION ALL
    SELECT exam_treatment_id, refined_category, 'Comp' FROM dental_complications
)
SELECT report_month, animal_id, name, species, sex, exam_treatment_id, surgery_type, surgery_date,
       refined_category, surgeon_name, comp_type
FROM candidates JOIN sited_treatments USING (exam_treatment_id)
WHERE report_month BETWEEN DATE '2025-01-01' AND DATE '2025-09-01'
QUALIFY row_number() OVER (
    PARTITION BY report_month, animal_id
    ORDER BY comp_type, surgery_date DESC, exam_treatment_id DESC, refined_category DESC) = 1
