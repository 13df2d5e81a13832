-- uses: sited_treatments
SELECT exam_treatment_id, exam_id, animal_id, name, date_of_birth, species_bucket AS species,
       repaired_sex AS sex, surgery_type, surgery_category, surgery_time, site_group, surgeon_name,
       assistant_name,
       row_number() OVER (
           PARTITION BY animal_id, surgery_type, report_month ORDER BY surgery_time, exam_treatment_id
       )::INT AS occurrence
FROM sited_treatments
WHERE is_listed
