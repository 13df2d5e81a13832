-- uses: sited_treatments, surgery_complications, dental_complications, dental_surgeries
WITH listed AS (
    SELECT 'surgery_numerator' AS dataset, exam_treatment_id, exam_condition_id, complication FROM surgery_complications
    UNION ALL
    SELECT 'dental_numerator', exam_treatment_id, exam_condition_id, complication FROM dental_complications
    UNION ALL
    SELECT 'dental_denominator', exam_treatment_id, NULL, NULL FROM dental_surgeries
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY animal_id, surgery_type, report_month ORDER BY surgery_time, exam_treatment_id)::INT AS occurrence
    FROM sited_treatments
)
SELECT dataset, report_month, animal_id, exam_treatment_id, exam_condition_id, surgery_type, surgery_date,
       complication, occurrence, name, date_of_birth,
       CASE WHEN dataset = 'surgery_numerator' THEN species_bucket ELSE species END AS species,
       CASE WHEN dataset = 'surgery_numerator' THEN repaired_sex ELSE sex END AS sex,
       site_group, surgeon_name, assistant_name
FROM listed JOIN numbered USING (exam_treatment_id)
