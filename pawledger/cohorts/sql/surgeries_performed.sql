-- uses: sited_treatments, surgery_register
WITH kept AS (
    SELECT r.*, t.report_month, t.surgery_date
    FROM surgery_register r JOIN sited_treatments t USING (exam_treatment_id)
    WHERE t.is_counted
    QUALIFY row_number() OVER (
        PARTITION BY r.animal_id, r.surgery_type, t.surgery_date ORDER BY r.surgery_time, exam_treatment_id) = 1
), first_locations AS (
    SELECT animal_id, location AS first_location
    FROM history_location JOIN ref_locations USING (location_id)
    WHERE location <> 'Off Site Clinic'
    QUALIFY row_number() OVER (PARTITION BY animal_id ORDER BY last_updated NULLS LAST, location) = 1
)
SELECT exam_treatment_id, report_month, animal_id, name, species, sex, surgery_type, surgery_date,
       surgery_category,
       CASE WHEN count(*) OVER exam > 1 THEN 'Multiple' ELSE surgery_category END AS refined_category,
       site_group, surgeon_name, assistant_name, occurrence, (count(*) OVER exam)::INT AS surgeries_in_exam,
       first_location
FROM kept LEFT JOIN first_locations USING (animal_id)
WINDOW exam AS (PARTITION BY animal_id, exam_id, surgery_date)
