-- uses: sited_treatments, surgeries_performed, surgery_complications
WITH candidates AS (
    SELECT exam_treatment_id, surgery_category, refined_category, 'NoComp' AS comp_type FROM surgeries_performed
    UNION ALL
    SELECT exam_treatment_id, surgery_category, refined_category, 'Comp' FROM surgery_complications
)
SELECT t.report_month, t.animal_id, c.surgery_category, t.name, t.species_bucket AS species,
       t.repaired_sex AS sex, exam_treatment_id, t.surgery_type, t.surgery_date, c.refined_category,
       t.surgeon_name, c.comp_type
FROM candidates c JOIN sited_treatments t USING (exam_treatment_id)
QUALIFY row_number() OVER (
    PARTITION BY t.report_month, t.animal_id, c.surgery_category
    ORDER BY c.comp_type, t.surgery_date DESC, exam_treatment_id DESC, c.refined_category <> 'Multiple') = 1
