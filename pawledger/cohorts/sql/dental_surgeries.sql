-- uses: sited_treatments
WITH kept AS (
    SELECT * FROM sited_treatments
    WHERE is_dental AND is_counted
    QUALIFY row_number() OVER (
        PARTITION BY animal_id, surgery_type, surgery_date ORDER BY surgery_time, exam_treatment_id) = 1
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY animal_id, surgery_date, exam_id) > 1 AS combined FROM kept
)
SELECT exam_treatment_id, report_month, animal_id, exam_id, species, surgery_type, surgery_date, combined
FROM marked
QUALIFY NOT combined OR row_number() OVER (
    PARTITION BY animal_id, surgery_date, combined ORDER BY exam_id, surgery_time, exam_treatment_id) = 1
